"""A versioned Parquet table that supports crash-safe read-modify-write updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedlake.sources.storage import StoragePath, escape_glob

_VERSION_MARKER_PREFIX = "_version_"

# The version being written, the current one, and the one that a slow reader may still be using.
_NUM_SLOTS = 3


class VersionedTable:
    """A table that is overwritten atomically. Concurrent writers are not supported.

    Versions rotate through a few subfolders and are committed by writing a marker file. Each is a
    full snapshot, which suits tables with one row per station or track, but not event tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        markers = StoragePath(
            self.spark, f"{escape_glob(self.path)}/slot-*/{_VERSION_MARKER_PREFIX}*"
        )
        versions = [
            int(name.removeprefix(_VERSION_MARKER_PREFIX))
            for name in markers.matching_names()
        ]
        return max(versions, default=0)

    def current_folder(self) -> str:
        """Return the data folder of the latest committed version."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._slot(version)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.spark.read.parquet(self.current_folder())

    def commit(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from ``read``."""
        version = self.version() + 1
        df.write.parquet(self._slot(version), mode="overwrite")
        StoragePath(
            self.spark, f"{self._slot(version)}/{_VERSION_MARKER_PREFIX}{version}"
        ).create_marker()

    def start_with(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it has no commits yet."""
        if not self.version():
            self.commit(df)

    def claim(self, incoming: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        """Return the incoming rows that no commit has processed, or None if there are none.

        ``keys`` identify units of input, such as files. New keys are recorded under the next
        version, so the next commit atomically marks them as processed.
        """
        version = self.version()
        receipts_path = f"{self.path}/receipts"
        pending_keys = incoming.select(*keys).distinct()
        reader = self.spark.read.schema(
            pending_keys.withColumn("version", lit(0)).schema
        )
        if StoragePath(self.spark, receipts_path).exists():
            processed_keys = reader.parquet(receipts_path).filter(
                col("version") <= version
            )
            pending_keys = pending_keys.join(processed_keys, list(keys), "left_anti")
        claimed_path = f"{receipts_path}/version={version + 1}"
        pending_keys.write.parquet(claimed_path, mode="overwrite")
        claimed_keys = reader.parquet(claimed_path)
        return (
            None
            if claimed_keys.isEmpty()
            else incoming.join(claimed_keys, list(keys), "left_semi")
        )

    def beside(self, version: int, name: str) -> str:
        """Return a sidecar folder for a version. It is reused in the same rotation as the slots."""
        return f"{self.path}/{name}-{version % _NUM_SLOTS}"

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot-{version % _NUM_SLOTS}"

"""A keyed table for streaming upserts, with a per-batch cost independent of the table's age."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from feedlake.functions.times import HOUR, period_number
from feedlake.sources.storage import StoragePath, escape_glob

TAIL_BATCHES = 10
# Matches the tail slots. At least one exists once the first batch has been written.
TAIL_GLOB = "tail/slot-*"

_COMPLETION_MARKER_PREFIX = "_before_batch_"


class Changelog:
    """Stores the latest row per key. Supports a single writer, which may be stopped at any time.

    ``tail``    rows from recent batches, in a fixed number of slots reused round-robin
    ``folded``  older rows, compacted to one per key and partitioned by the hour of ``time``
    ``staged``  the partitions rewritten by the last compaction, kept so it can be retried

    When all slots are full, the tail is compacted into the hourly partitions it affects. A read
    concurrent with a compaction may fail on a missing file and must then be retried.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], time: str
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = [*keys, time]
        self._hour = period_number(time, HOUR).alias("hour")

    def log(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows. A replayed batch overwrites its previous attempt."""
        if batch_id and batch_id % TAIL_BATCHES == 0:
            self._fold(batch_id)
        batch_df = rows.withColumn("batch_id", lit(batch_id).cast("long"))
        batch_df.write.parquet(
            f"{self.folder}/tail/slot-{batch_id % TAIL_BATCHES}", "overwrite"
        )

    def read(
        self, since_hour: int | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Return the current rows, or the state before the in-progress batch ``before_batch``.

        ``since_hour`` prunes earlier partitions. Only hours present in the tail are shuffled.
        """
        tail, hour_paths = self._tail(), self._hour_folders("folded")
        # Prefer staged partitions: an interrupted compaction may have left final ones incomplete.
        marker = StoragePath(
            self.spark,
            f"{escape_glob(self.folder)}/staged/{_COMPLETION_MARKER_PREFIX}*",
        )
        if marker.matches_anything():
            hour_paths |= self._hour_folders("staged")
        if before_batch is not None:
            tail = tail.filter(col("batch_id") < before_batch)
        if since_hour is not None:
            tail = tail.filter(self._hour >= since_hour)
            hour_paths = {
                hour: path for hour, path in hour_paths.items() if hour >= since_hour
            }
        affected_paths = self._touched(hour_paths, tail)
        merged = self._latest(tail.union(self._rows_in(affected_paths, tail)))
        return merged.union(
            self._rows_in({*hour_paths.values()} - affected_paths, tail)
        ).drop("batch_id")

    def _fold(self, batch_id: int) -> None:
        staging_dir = f"{self.folder}/staged"
        tail = self._tail()
        marker = StoragePath(
            self.spark, f"{staging_dir}/{_COMPLETION_MARKER_PREFIX}{batch_id}"
        )
        if not marker.exists():
            existing_rows = self._rows_in(
                self._touched(self._hour_folders("folded"), tail), tail
            )
            merged = self._latest(tail.union(existing_rows)).select("*", self._hour)
            merged.hint("rebalance", "hour").write.parquet(
                staging_dir, "overwrite", partitionBy="hour"
            )
            marker.create_marker()
        staged_rows = self._rows_in(self._hour_folders("staged").values(), tail).select(
            "*", self._hour
        )
        writer = staged_rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.folder}/folded", "overwrite", partitionBy="hour")

    def _tail(self) -> DataFrame:
        return self.spark.read.parquet(f"{escape_glob(self.folder)}/{TAIL_GLOB}")

    def _hour_folders(self, part: str) -> dict[int, str]:
        parent = f"{escape_glob(self.folder)}/{part}"
        names = StoragePath(self.spark, f"{parent}/hour=*").matching_names()
        return {int(name.removeprefix("hour=")): f"{parent}/{name}" for name in names}

    def _touched(self, hours: dict[int, str], tail: DataFrame) -> set[str]:
        tail_hours = tail.select(self._hour).distinct().collect() if hours else []
        return {hours[hour] for (hour,) in tail_hours if hour in hours}

    def _rows_in(self, paths: Collection[str], template_df: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(template_df.schema).parquet(*paths)
            if paths
            else template_df.limit(0)
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self.keys]
        latest_values = [max_by(name, "batch_id").alias(name) for name in value_columns]
        return changes.groupBy(*self.keys).agg(*latest_values).select(*changes.columns)

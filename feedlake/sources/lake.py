"""Readers for the Parquet lake and the landing folder for API responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, timestamp_micros

from feedlake.schemas import READING_SCHEMA, Columns, to_ddl
from feedlake.sources.storage import resolve_stream_path

# By default a file stream silently skips files over a week older than the newest one it has seen,
# which would lose restored or copied files.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

BYTES_PER_BATCH = 64 << 30

_RESPONSE_FILE_PATTERN = r"^response_(-?\d+)(?:_(-?\d+))?\.json$"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: Columns,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive at ``path``.

    Unless ``options`` sets a per-trigger limit, a backlog is processed in batches of
    ``BYTES_PER_BATCH``, so a restarted job reprocesses only the last batch.
    """
    options = {**NO_FILE_AGE_LIMIT_OPTIONS, **(options or {})}
    if not any(name.lower().endswith("pertrigger") for name in options):
        options["maxBytesPerTrigger"] = str(BYTES_PER_BATCH)
    reader = spark.readStream.schema(to_ddl(columns)).options(**options)
    return reader.parquet(resolve_stream_path(spark, path)).select(*columns)


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Load readings from the lake. If a stream writes the lake, only committed files are read."""
    return (
        spark.read.schema(to_ddl(READING_SCHEMA)).parquet(lake).select(*READING_SCHEMA)
    )


def read_response_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each ``*.json`` file that lands in the folder as one message with a ``response_id``.

    The ID and poll time are parsed from file names like ``response_<id>_<epoch microseconds>.json``.
    If the name has no timestamp, the file's modification time is used instead.
    """
    files = spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS).text(
        folder, wholetext=True, pathGlobFilter="*.json"
    )
    response_id, epoch_micros = (
        regexp_extract("_metadata.file_name", _RESPONSE_FILE_PATTERN, group).try_cast(
            "long"
        )
        for group in (1, 2)
    )
    fetched_at = coalesce(
        timestamp_micros(epoch_micros), "_metadata.file_modification_time"
    )
    return files.select(
        response_id.alias("response_id"),
        fetched_at.alias("timestamp"),
        col("value").cast("binary"),
    )

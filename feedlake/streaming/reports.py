"""Deduplicate station reports, which the feed redelivers on every poll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.missing import all_not_null
from feedlake.functions.readings import REPORT_COLUMNS
from feedlake.operators.snapshots import flatten_snapshots
from feedlake.streaming.sinks import StreamConfig, write_to_batch_folders


def append_new_reports(
    messages: DataFrame, folder: str, config: StreamConfig
) -> StreamingQuery:
    """Append each report in the first batch that contains it, and drop duplicates however late.

    On a stream, ``dropDuplicates`` shuffles every duplicate, so a stale station's repeated report
    would overload one task. An aggregation combines duplicates before the shuffle. Its state holds
    the timestamps of the first and last batch containing the report, which are equal only while
    the report is new. Batch timestamps are checkpointed, so replays are deterministic.
    """
    readings = flatten_snapshots(messages, REPORT_COLUMNS).filter(
        all_not_null("stationcode", "duedate")
    )
    distinct_reports = (
        readings.withColumn("batch_time", current_timestamp())
        .groupBy(*REPORT_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return write_to_batch_folders(
        distinct_reports.filter("is_new").select(*REPORT_COLUMNS), folder, config
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``append_new_reports``."""
    return spark.read.parquet(folder).select(*REPORT_COLUMNS)

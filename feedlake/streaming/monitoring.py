"""Monitor a running feed: track progress, preview readings and quarantine invalid messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    count,
    desc,
    length,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.json_text import is_json, json_type, decode_utf8
from feedlake.operators.snapshots import flatten_snapshots, parse_snapshot
from feedlake.schemas import MESSAGE_SCHEMA, to_ddl
from feedlake.streaming.sinks import (
    StreamConfig,
    for_each_batch,
    write_to_memory_table,
    write_to_parquet,
)

_MAX_ROWS = 2**31 - 1
_VALIDATION_RESULT_SCHEMA = {
    **MESSAGE_SCHEMA,
    "records": "INT",
    "status": "STRING",
    "outcome": "STRING",
}


def track_progress(
    messages: DataFrame, table: str, config: StreamConfig
) -> StreamingQuery:
    """Maintain an in-memory table of consumer progress, with one row per topic partition.

    After a restart, the first new batch repopulates the table from the checkpoint.
    """
    progress = messages.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        F.sum(zeroifnull(length("value"))).alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("timestamp").alias("latest_timestamp"),
    )
    return write_to_memory_table(progress, table, config)


def print_batch(rows: DataFrame, batch_id: int) -> None:
    """Print all rows of a preview."""
    print(f"Batch {batch_id}")
    rows.show(_MAX_ROWS, truncate=False)


def preview_readings(
    messages: DataFrame,
    config: StreamConfig,
    rows: int = 5,
    show: Callable[[DataFrame, int], None] = print_batch,
) -> StreamingQuery:
    """Show up to ``rows`` of the latest readings in each batch.

    Only those rows are sent to the driver, whereas Spark's console sink collects the whole batch.
    """

    def show_latest(readings: DataFrame, batch_id: int) -> None:
        sorted_readings = readings.orderBy(
            desc("timestamp"), asc_nulls_last("stationcode")
        )
        show(sorted_readings.limit(rows), batch_id)

    return for_each_batch(flatten_snapshots(messages), show_latest, config)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add a ``records`` count and a validation ``status`` to each message.

    The status is ``ok``, or the reason there are no records: ``no_value``, ``malformed``,
    ``not_object``, ``no_results`` or ``empty_results``. Uses the ingestion parser, so results match.
    """
    text = decode_utf8(col("value"))
    record_count = col("records")
    status = (
        when(record_count > 0, "ok")
        .when(record_count == 0, "empty_results")
        .when(zeroifnull(length("value")) == 0, "no_value")
        .when(~is_json(text), "malformed")
        .when(json_type(text) != "object", "not_object")
        .otherwise("no_results")
    )
    results = parse_snapshot(col("value"), ["stationcode"])["results"]
    messages_with_counts = messages.withColumn("records", array_size(results))
    return messages_with_counts.withColumns(
        {"status": status, "records": zeroifnull(record_count)}
    )


def quarantine_messages(
    messages: DataFrame, folder: str, config: StreamConfig
) -> StreamingQuery:
    """Validate every message and quarantine the raw bytes of those that yield no readings.

    Invalid messages go to the ``outcome=quarantined`` partition, and the results for the rest to
    ``outcome=accepted``. One commit covers both, so no message is lost or duplicated.
    """
    is_invalid = col("status") != "ok"
    validation_results = validate_messages(messages).withColumns(
        {
            "value": when(is_invalid, col("value")),
            "outcome": when(is_invalid, "quarantined").otherwise("accepted"),
        }
    )
    return write_to_parquet(
        validation_results, folder, config, partition_by=["outcome"]
    )


def read_validation_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``quarantine_messages``. Filtering on ``outcome`` prunes partitions."""
    return spark.read.schema(to_ddl(_VALIDATION_RESULT_SCHEMA)).parquet(folder)

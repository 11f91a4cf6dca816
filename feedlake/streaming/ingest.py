"""Ingest a message stream into the lake. These jobs are stateless and require no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.snapshots import flatten_snapshots, parse_top_level
from feedlake.schemas import READING_SCHEMA
from feedlake.sources.catalog import create_table
from feedlake.streaming.sinks import StreamConfig, write_to_parquet, write_to_table

# Sets the watermark shown in a stream's progress reports. There is no stateful operator
# downstream, so messages that arrive later than this are still written.
ALLOWED_LATENESS = "1 minute"

RECORD_POSITION_COLUMNS = ("msg_partition", "msg_offset", "record_no")


def ingest_readings(
    messages: DataFrame, lake: str, run: StreamConfig, keep: Sequence[str] = ()
) -> StreamingQuery:
    """Append one flat row per station record to the lake, with the ``keep`` message columns first."""
    readings = flatten_snapshots(messages, [*keep, *READING_SCHEMA])
    return write_to_parquet(
        readings.withWatermark("timestamp", ALLOWED_LATENESS), lake, run
    )


def ingest_top_level(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Append one row per message, keeping its records as JSON text, including undeclared fields."""
    parsed_messages = parse_top_level(messages).withWatermark(
        "timestamp", ALLOWED_LATENESS
    )
    return write_to_parquet(parsed_messages, folder, run)


def ingest_to_table(
    messages: DataFrame, table: str, run: StreamConfig
) -> StreamingQuery:
    """Append readings to a catalog table, with their source message and position for lineage."""
    readings = flatten_snapshots(messages, [*RECORD_POSITION_COLUMNS, *READING_SCHEMA])
    description = "Station readings, traceable to their messages"
    create_table(messages.sparkSession, table, dict(readings.dtypes), description)
    return write_to_table(readings, table, run)


def archive_payloads(
    messages: DataFrame, folder: str, run: StreamConfig
) -> StreamingQuery:
    """Append each message's ``payload`` as unparsed text. Invalid bytes become U+FFFD."""
    payload = make_valid_utf8(col("value").cast("string")).alias("payload")
    return write_to_parquet(
        messages.select("msg_partition", "msg_offset", payload), folder, run
    )

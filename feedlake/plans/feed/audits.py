"""Audits for issues the pipeline silently tolerates, such as lost, late and duplicate messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    explode,
    inline,
    length,
    map_entries,
    sha2,
    shiftright,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from feedlake.functions.json_text import (
    is_empty_json,
    is_json,
    json_skeleton,
    parse_json_if_valid,
    parse_json_lenient,
    skeleton_value_type,
    decode_utf8,
)
from feedlake.functions.times import MINUTE, period_number, seconds_between
from feedlake.operators.series import Series
from feedlake.schemas import STATION_RECORD_SCHEMA

_OFFSET_BITS_PER_SLICE = 13


def find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each partition."""
    with_previous_df = _series_by_offset().with_previous(
        _select_message_positions(messages_df), "msg_offset", "timestamp"
    )
    return with_previous_df.filter("msg_offset - previous.msg_offset > 1").selectExpr(
        "msg_partition",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - previous.msg_offset - 1 AS missing",
        "previous.timestamp AS before_timestamp",
        "timestamp AS after_timestamp",
    )


def find_late_messages(
    messages_df: DataFrame, allowed_lateness_seconds: float = MINUTE
) -> DataFrame:
    """Find messages that lag an earlier one in the partition by more than the allowed lateness."""
    return (
        _series_by_offset()
        .with_earlier_max(
            _select_message_positions(messages_df), "timestamp", "newest_before"
        )
        .withColumn("late_seconds", seconds_between("timestamp", "newest_before"))
        .filter(col("late_seconds") > allowed_lateness_seconds)
    )


def find_resent_messages(messages_df: DataFrame) -> DataFrame:
    """Find messages that were sent more than once, duplicating their readings in the lake.

    Duplicates share a timestamp and payload. Each group is reported under its lowest partition and
    offset, with its count in ``copies``. Payloads are hashed so that only digests are shuffled.
    """
    return (
        messages_df.filter(length("value") > 0)
        .groupBy("timestamp", sha2("value", 256).alias("payload_sha256"))
        .agg(
            F.min(struct("msg_partition", "msg_offset")).alias("first"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("first.*", "timestamp", "payload_sha256", "copies")
    )


def summarize_poll_health(
    responses_df: DataFrame, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute the number of API ``polls`` and their ``share`` by time window and ``outcome``.

    The outcome is ``no_connection``, ``not_json``, ``empty``, ``records``, or ``no_records`` for
    any other JSON. ``no_records`` responses are further grouped by ``error_code``, if present.
    """
    body, parsed_body = col("body"), col("answer")
    has_records = array_size(parsed_body["results"]) > 0
    outcome = (
        when(has_records, "records")
        .when(body.isNull(), "no_connection")
        .when(~is_json(body), "not_json")
        .when(is_empty_json(body), "empty")
        .otherwise("no_records")
    )
    window_start = timestamp_seconds(
        period_number("fetched_at", window_seconds) * window_seconds
    )
    response_schema = "results ARRAY<STRING>, error_code STRING"
    outcome_counts_df = (
        responses_df.withColumn("answer", parse_json_if_valid(body, response_schema))
        .groupBy(
            window_start.alias("window_start"),
            outcome.alias("outcome"),
            when(has_records, None)
            .otherwise(parsed_body["error_code"])
            .alias("error_code"),
        )
        .agg(count("*").alias("polls"))
    )
    polls_per_window = F.sum("polls").over(Window.partitionBy("window_start"))
    return outcome_counts_df.withColumn("share", col("polls") / polls_per_window)


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Report the fields and JSON types observed in station records, with first and last seen times.

    Fields not ``declared`` in the schema are never written to the lake. A field repeated within a
    record is counted once per distinct type.
    """
    payload = decode_utf8(col("value"))
    parsed_payload = parse_json_lenient(
        json_skeleton(when(is_json(payload), payload)), "results ARRAY<STRING>"
    )
    records_df = messages_df.select(
        "timestamp", explode(parsed_payload["results"]).alias("record")
    )
    field_entries = map_entries(
        parse_json_lenient(col("record"), "MAP<STRING, STRING>")
    )
    record_schema = transform(
        field_entries,
        lambda entry: struct(entry["key"], skeleton_value_type(entry["value"])),
    )
    # Most records share the same fields and types, so aggregate by schema before exploding them.
    schemas_df = (
        records_df.filter(col("record").startswith("{"))
        .groupBy(record_schema.alias("shape"))
        .agg(
            count("*").alias("records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    fields_df = schemas_df.select(
        "*", inline(array_distinct("shape")).alias("field", "json_type")
    )
    return fields_df.groupBy("field", "json_type").agg(
        col("field").isin(*STATION_RECORD_SCHEMA).alias("declared"),
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _select_message_positions(messages_df: DataFrame) -> DataFrame:
    return messages_df.select("msg_partition", "msg_offset", "timestamp")


def _series_by_offset() -> Series:
    slice_number = shiftright("msg_offset", _OFFSET_BITS_PER_SLICE)
    return Series(["msg_partition"], "msg_offset", slice_number)

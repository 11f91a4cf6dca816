"""Publishing of new API responses and historical lake readings to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when

from feedlake.functions.json_text import (
    is_empty_json,
    is_json,
    json_type,
    parse_json_if_valid,
)
from feedlake.operators.reuse import kept
from feedlake.operators.snapshots import encode_snapshots
from feedlake.sources.topics import Topic

# Sentinel JSON string that tells consumers a poll failed to connect.
FAILED_POLL_PAYLOAD = '"Failed to get data from api"'


def responses_to_messages(responses_df: DataFrame) -> DataFrame:
    """Convert each valid, non-empty JSON response to a message, leaving its body unchanged.

    A null body indicates a failed connection and becomes ``FAILED_POLL_PAYLOAD``. Each message
    includes its ``json_type`` and ``records``, the length of the ``results`` array.
    """
    return _to_messages(_classify_responses(responses_df))


def publish_responses(responses_df: DataFrame, topic: Topic, rejects: str) -> None:
    """Publish the responses, and append those with invalid JSON to the ``rejects`` folder."""
    with kept(_classify_responses(responses_df)) as classified_df:
        invalid_df = classified_df.filter(col("json_type").isNull())
        invalid_df.select(*responses_df.columns).write.parquet(rejects, mode="append")
        topic.publish(_to_messages(classified_df))


def replay_readings(
    readings_df: DataFrame, topic: Topic, max_records: int | None = None
) -> None:
    """Republish lake readings as their original snapshots, one per ``source_file`` and poll."""
    topic.publish(
        encode_snapshots(readings_df, ["source_file", "timestamp"], max_records)
    )


def _classify_responses(responses_df: DataFrame) -> DataFrame:
    """Add ``json_type`` (null for invalid JSON) and ``records``, parsing each snapshot once."""
    body = col("body")
    record_count = col("records")
    results = parse_json_if_valid(body, "results ARRAY<STRING>")["results"]
    return (
        responses_df.fillna(FAILED_POLL_PAYLOAD, "body")
        .withColumn("records", array_size(results))
        .withColumn(
            "json_type", when(record_count.isNotNull() | is_json(body), json_type(body))
        )
    )


def _to_messages(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(
        col("json_type").isNotNull() & ~is_empty_json(col("body"))
    ).select(
        "response_id",
        col("fetched_at").alias("timestamp"),
        col("body").cast("binary").alias("value"),
        "json_type",
        "records",
    )

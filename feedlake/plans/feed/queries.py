"""Publishing jobs and topic audits that run on the datasets in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.feed import audits, publishing
from feedlake.sources.datasets import read_dataset
from feedlake.sources.scratch import create_scratch_folder
from feedlake.sources.topics import FolderTopic


def publish_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed API responses, except empty or malformed ones, and read the topic back."""
    scratch_dir = create_scratch_folder(spark, "publish")
    topic = FolderTopic(f"{scratch_dir}/topic")
    responses_df = read_dataset(spark, data_dir, "api_responses")
    publishing.publish_responses(responses_df, topic, rejects=f"{scratch_dir}/rejects")
    return topic.read(spark).select(
        "response_id", "timestamp", "value", "json_type", "records"
    )


def readings_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake's readings as snapshot messages, and read the topic back."""
    topic = FolderTopic(f"{create_scratch_folder(spark, 'replay')}/topic")
    publishing.replay_readings(read_dataset(spark, data_dir, "station_readings"), topic)
    return topic.read(spark).select(
        "source_file", "timestamp", "total_count", "records", "value"
    )


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return audits.find_offset_gaps(read_dataset(spark, data_dir, "feed_messages"))


def feed_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that arrived more than a minute late."""
    return audits.find_late_messages(read_dataset(spark, data_dir, "feed_messages"))


def feed_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that were resent under a new offset."""
    return audits.find_resent_messages(read_dataset(spark, data_dir, "feed_messages"))


def api_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station API poll outcomes per five-minute window, including failures and errors."""
    return audits.summarize_poll_health(read_dataset(spark, data_dir, "api_responses"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types found in the station records."""
    return audits.detect_schema_drift(read_dataset(spark, data_dir, "feed_messages"))

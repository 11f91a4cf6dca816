"""End-to-end pipeline from the topic to the lake, warehouse table, staging view and mart."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.warehouse.loading import replicate_lake
from feedlake.plans.warehouse.models import build_models
from feedlake.sources.topics import Topic
from feedlake.streaming.ingest import ingest_readings
from feedlake.streaming.sinks import StreamConfig

READINGS_TABLE = "readings"


def run_pipeline(
    spark: SparkSession, topic: Topic, lake: str, schema: str, checkpoint_dir: str
) -> DataFrame:
    """Bring every layer up to date with the topic, in order, and return the mart.

    Both streams checkpoint under ``checkpoint_dir`` and process only new data, while the models
    are fully rebuilt. To recover from an interruption in any layer, call this function again.
    """
    table = f"{schema}.{READINGS_TABLE}"
    ingest_config = StreamConfig(f"{checkpoint_dir}/ingest", every=None)
    replication_config = StreamConfig(f"{checkpoint_dir}/replication", every=None)
    ingest_readings(topic.stream(spark), lake, ingest_config).awaitTermination()
    replicate_lake(spark, lake, table, replication_config).awaitTermination()
    return build_models(spark, table, schema)

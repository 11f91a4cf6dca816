"""Run warehouse jobs on the datasets in a data directory. Each job gets its own scratch space."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import utc_date
from feedlake.plans.warehouse import (
    flow,
    lake_upkeep,
    models,
    quality,
    row_ids,
)
from feedlake.sources.datasets import (
    DATASET_SCHEMAS,
    dataset_path,
    create_inline_table,
    read_dataset,
)
from feedlake.sources.scratch import create_scratch_folder
from feedlake.sources.topics import FolderTopic
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming.sinks import create_scratch_run

LOAD_TIME = datetime(2024, 5, 15, 12, tzinfo=UTC)
EXPIRY = datetime(2025, 1, 1, tzinfo=UTC)

_RESTORED_OBJECT_SCHEMA = {
    "object_name": "STRING",
    "kind": "STRING",
    "partition_column": "STRING",
    "expires_at": "TIMESTAMP",
    "row_count": "BIGINT",
    "dropped": "BOOLEAN",
}


def station_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the lake, then incrementally merge new feed messages into it."""
    mart = VersionedTable(spark, create_scratch_folder(spark, "mart"))
    models.initialize_mart(_read_station_readings(spark, data_dir), mart)
    models.merge_into_mart(read_dataset(spark, data_dir, "feed_messages"), mart)
    return mart.read()


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake's readings and compact them into daily partitions."""
    destination = f"{create_scratch_folder(spark, 'compaction')}/lake"
    return lake_upkeep.compact_lake(
        spark, dataset_path(data_dir, "station_readings"), destination
    )


def lake_polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute between readings in the lake."""
    return lake_upkeep.find_polling_gaps(_read_station_readings(spark, data_dir))


def lake_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly fraction of the network's stations that have a reading in the lake."""
    return lake_upkeep.compute_network_coverage(_read_station_readings(spark, data_dir))


def id_range_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one ID per reading, persist the IDs in memory and on disk, and scan each twice."""
    return row_ids.scan_persisted_id_range(
        spark, _read_station_readings(spark, data_dir).count()
    )


def _read_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "station_readings")

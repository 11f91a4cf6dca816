"""Warehouse analytics models: a staging view and a mart of reading counts per station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from feedlake.operators.merging import merge_aggregates
from feedlake.operators.snapshots import flatten_snapshots
from feedlake.schemas import WAREHOUSE_READING_SCHEMA
from feedlake.sources.catalog import create_view, replace_table
from feedlake.sources.offsets import claim_offsets
from feedlake.sources.versioned import VersionedTable

# Maps source columns to their analyst-facing names in the staging view.
STAGING_COLUMN_MAPPING = {
    "stationcode": "station_id",
    "name": "station_name",
    "capacity": "capacity",
    "numdocksavailable": "number_of_available_docks",
    "numbikesavailable": "number_of_available_bikes",
    "mechanical": "mechanical",
    "ebike": "electronic_bike",
    "duedate": "due_date",
    "is_renting": "is_renting",
    "is_returning": "is_returning",
}

STAGING_VIEW = "staged_readings"
MART_TABLE = "station_stats"

_STATION_KEY_COLUMNS = ["station_id", "station_name"]


def create_staging_view(
    spark: SparkSession, source_table: str, schema: str
) -> DataFrame:
    """Create or replace the schema's staging view over a readings table, and return it."""
    view = f"{schema}.{STAGING_VIEW}"
    select_list = ", ".join(
        f"CAST({column} AS {WAREHOUSE_READING_SCHEMA[column]}) AS {alias}"
        for column, alias in STAGING_COLUMN_MAPPING.items()
    )
    return create_view(
        spark, view, source_table, select_list, "Station readings for analysts"
    )


def aggregate_station_stats(staged_readings: DataFrame) -> DataFrame:
    """Count the non-null dock and bike readings for each station ID and name.

    These are counts of readings, not sums. A renamed station has a row under each name.
    """
    return staged_readings.groupBy(*_STATION_KEY_COLUMNS).agg(
        count("number_of_available_docks").alias("available_docks"),
        count("number_of_available_bikes").alias("available_bikes"),
    )


def build_models(spark: SparkSession, source_table: str, schema: str) -> DataFrame:
    """Rebuild the staging view and mart, and return the mart by descending dock reading count."""
    stats = aggregate_station_stats(create_staging_view(spark, source_table, schema))
    mart = replace_table(
        stats, f"{schema}.{MART_TABLE}", "Dock and bike readings per station"
    )
    return mart.orderBy(desc("available_docks"))


def initialize_mart(readings: DataFrame, mart: VersionedTable) -> None:
    """Backfill an incremental mart from historical readings, unless it already exists."""
    stats = aggregate_station_stats(readings.withColumnsRenamed(STAGING_COLUMN_MAPPING))
    mart.start_with(stats.withColumn("change", lit("unchanged")))


def merge_into_mart(messages: DataFrame, mart: VersionedTable) -> None:
    """Merge counts from unprocessed messages into the mart. Messages may arrive out of order."""
    new_messages = claim_offsets(messages, mart)
    if new_messages is None:
        return
    fields = ["stationcode", "name", "numdocksavailable", "numbikesavailable"]
    stats = aggregate_station_stats(
        flatten_snapshots(new_messages, fields).withColumnsRenamed(
            STAGING_COLUMN_MAPPING
        )
    )
    aggregations = {"available_docks": F.sum, "available_bikes": F.sum}
    mart.commit(
        merge_aggregates(mart.read(), stats, _STATION_KEY_COLUMNS, aggregations)
    )

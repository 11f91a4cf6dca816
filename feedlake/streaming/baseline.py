"""Compare live readings with the historical baseline for their station and hour of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.readings import has_valid_bike_count
from feedlake.functions.times import hour_of_day
from feedlake.operators.joins import salted_join
from feedlake.operators.reuse import kept
from feedlake.operators.snapshots import flatten_snapshots
from feedlake.streaming.ingest import RECORD_POSITION_COLUMNS
from feedlake.streaming.sinks import (
    BATCH_FOLDER_GLOB,
    StreamConfig,
    for_each_batch,
    write_batch,
    require_output_matches_checkpoint,
)


def usual_bikes(history: DataFrame) -> DataFrame:
    """Compute the mean number of available bikes per station and UTC hour of day."""
    return (
        history.filter(has_valid_bike_count())
        .groupBy("stationcode", hour_of_day("timestamp").alias("hour_of_day"))
        .agg(avg("numbikesavailable").alias("usual_bikes"))
    )


def compare_with_baseline(
    messages: DataFrame, baseline: DataFrame, folder: str, config: StreamConfig
) -> StreamingQuery:
    """Append each live reading with its baseline (``usual_bikes``) and its ``difference`` from it.

    Every batch scans the baseline, so pass a materialized one. It grows with the station network,
    so no broadcast is forced. Instead each batch salts the join for its own skewed stations.
    """

    def compare_batch(readings: DataFrame, batch_id: int) -> None:
        with kept(readings):
            joined = salted_join(
                readings.withColumn("hour_of_day", hour_of_day("timestamp")),
                baseline,
                keys=["stationcode", "hour_of_day"],
                spread_by=RECORD_POSITION_COLUMNS,
                how="left",
            )
            comparison_exprs = [
                "usual_bikes",
                "numbikesavailable - usual_bikes AS difference",
            ]
            write_batch(
                joined.selectExpr(*readings.columns, *comparison_exprs),
                folder,
                batch_id,
            )

    require_output_matches_checkpoint(
        messages.sparkSession, folder, BATCH_FOLDER_GLOB, config
    )
    columns = [
        *RECORD_POSITION_COLUMNS,
        "stationcode",
        "timestamp",
        "numbikesavailable",
    ]
    valid_readings = flatten_snapshots(messages, columns).filter(has_valid_bike_count())
    return for_each_batch(valid_readings, compare_batch, config)


def read_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``compare_with_baseline``."""
    return spark.read.parquet(folder).drop("batch_id")

"""Lake maintenance: small-file compaction and completeness checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from feedlake.functions.times import (
    DAY,
    MINUTE,
    hour_start,
    period_number,
    seconds_between,
    utc_date,
)
from feedlake.operators.series import Series
from feedlake.schemas import READING_SCHEMA, to_ddl
from feedlake.sources.lake import read_lake
from feedlake.sources.storage import require_disjoint_paths, require_safe_overwrite


def compact_lake(spark: SparkSession, lake: str, destination: str) -> DataFrame:
    """Overwrite the destination with deduplicated readings, partitioned by day, and return them.

    Rebalancing sizes files by bytes, so a low-volume day gets one file and a larger day is split
    as needed. Sorting by station within each file lets Parquet run-length encode repeated values.
    """
    require_disjoint_paths(spark, lake, destination)
    require_safe_overwrite(spark, destination, "reading_date=*")
    (
        read_lake(spark, lake)
        .distinct()
        .withColumn("reading_date", utc_date("timestamp"))
        .hint("rebalance", "reading_date")
        .sortWithinPartitions("reading_date", "stationcode", "timestamp")
        .write.option("partitionOverwriteMode", "static")
        .parquet(destination, mode="overwrite", partitionBy="reading_date")
    )
    return spark.read.schema(
        to_ddl({**READING_SCHEMA, "reading_date": "DATE"})
    ).parquet(destination)


def find_polling_gaps(
    readings: DataFrame, threshold_seconds: int = MINUTE
) -> DataFrame:
    """Find intervals longer than ``threshold_seconds`` with no readings from any station.

    Such a gap cannot fit inside a time bucket as wide as the threshold, so only each bucket's first
    and last readings matter. The number of buckets scales with the time span, not the row count.
    """
    buckets = readings.groupBy(
        period_number("timestamp", threshold_seconds).alias("period")
    ).agg(F.min("timestamp").alias("opened"), F.max("timestamp").alias("closed"))
    lagged_buckets = Series([], "opened", period_number("opened", DAY)).with_previous(
        buckets, "closed"
    )
    return (
        lagged_buckets.selectExpr("previous.closed AS gap_start", "opened AS gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > threshold_seconds)
    )


def compute_network_coverage(readings: DataFrame) -> DataFrame:
    """Compute the ratio of observed ``stations`` to ``network_size`` for each UTC hour.

    Each poll fetches only one page of stations, along with the total count reported by the API.
    Low ``coverage`` means that stations are missing from the lake even though polling continued.
    """
    hourly_counts = readings.groupBy(hour_start("timestamp").alias("hour_start")).agg(
        count_distinct("stationcode").alias("stations"),
        F.max("total_count").alias("network_size"),
    )
    network_size = col("network_size")
    return hourly_counts.withColumn(
        "coverage", when(network_size > 0, col("stations") / network_size)
    )

"""Cluster stations by their daily usage patterns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    least,
    lit,
    map_from_entries,
    struct,
)

from feedlake.functions.readings import has_valid_bike_count
from feedlake.functions.times import hour_of_day
from feedlake.operators.learning import assign_clusters


def build_occupancy_profiles(readings: DataFrame) -> DataFrame:
    """Compute each station's mean occupancy for each of the 24 UTC hours as ``profile``.

    ``mean_fill`` is the mean of the hourly values, and is used to impute hours without readings.
    """
    occupancy = least(col("numbikesavailable") / col("capacity"), lit(1.0))
    return (
        readings.filter(has_valid_bike_count() & (col("capacity") > 0))
        .groupBy("stationcode", hour_of_day("timestamp").alias("hour"))
        .agg(avg(occupancy).alias("fill"))
        .groupBy("stationcode")
        .agg(
            avg("fill").alias("mean_fill"),
            map_from_entries(collect_list(struct("hour", "fill"))).alias("fills"),
        )
        .selectExpr(
            "stationcode",
            "mean_fill",
            "transform(sequence(0, 23), hour -> coalesce(fills[hour], mean_fill)) AS profile",
        )
    )


def cluster_stations_by_usage(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each station a ``cluster`` by profile, such as residential, office or nightlife."""
    return assign_clusters(
        build_occupancy_profiles(readings), "profile", num_clusters
    ).drop("profile")

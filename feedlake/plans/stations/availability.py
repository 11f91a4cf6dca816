"""Bike availability metrics by station, hour, commune and grid cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    grouping,
    lead,
    least,
    lit,
    percentile,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
)

from feedlake.functions.geo import has_valid_coordinates
from feedlake.functions.missing import all_not_null
from feedlake.functions.readings import has_valid_bike_count, is_set
from feedlake.functions.times import (
    HOUR,
    hour_of_day,
    hour_start,
    is_weekend,
    period_number,
    utc_date,
)
from feedlake.operators.joins import salted_join
from feedlake.operators.ranking import max_row_per_group, top_n_per_group
from feedlake.plans.stations.timeline import get_bike_levels
from feedlake.sources.scratch import materialize

_BIKES_COLUMN = "numbikesavailable"
_COMMUNE_COLUMN = "code_insee_commune"


def aggregate_hourly_availability(readings: DataFrame) -> DataFrame:
    """Aggregate bike counts and mean fill ratio (bikes / capacity) per station and UTC hour."""
    fill_ratio = when(col("capacity") > 0, col(_BIKES_COLUMN) / col("capacity"))
    return (
        readings.filter(has_valid_bike_count())
        .groupBy("stationcode", hour_start("timestamp").alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            avg(_BIKES_COLUMN).alias("mean_bikes"),
            F.min(_BIKES_COLUMN).alias("min_bikes"),
            F.max(_BIKES_COLUMN).alias("max_bikes"),
            avg(fill_ratio).alias("mean_fill"),
        )
    )


def compute_availability_probability(readings: DataFrame) -> DataFrame:
    """Compute bike and dock availability probabilities by station, hour of day and weekend flag.

    Bikes count as available only while the station is renting, and docks only while it accepts
    returns. Each day is weighted equally, regardless of how often the station was polled.
    """
    group_keys = ["stationcode", "weekend", "hour_of_day"]
    bike_available = (col(_BIKES_COLUMN) > 0) & is_set("is_renting")
    dock_available = (col("numdocksavailable") > 0) & is_set("is_returning")
    is_complete = (col("numdocksavailable") >= 0) & all_not_null(
        "is_renting", "is_returning"
    )
    return (
        readings.filter(has_valid_bike_count() & is_complete)
        .groupBy("stationcode", hour_start("timestamp").alias("hour"))
        .agg(
            avg(bike_available.cast("int")).alias("with_bike"),
            avg(dock_available.cast("int")).alias("with_dock"),
        )
        .withColumns(
            {"weekend": is_weekend("hour"), "hour_of_day": hour_of_day("hour")}
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("days"),
            avg("with_bike").alias("bike_chance"),
            avg("with_dock").alias("dock_chance"),
        )
    )


def detect_anomalies(readings: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Return readings more than ``mad_threshold`` median absolute deviations (MAD) from the median.

    The median and MAD are exact and computed per station, hour of day and weekend flag, with the
    MAD clamped to at least 1. Both come from a histogram of bike counts, whose size depends on
    station capacity rather than polling frequency.
    """
    group_keys = ["stationcode", "hour_of_day", "weekend"]
    bike_levels = materialize(get_bike_levels(readings)).withColumns(
        {"hour_of_day": hour_of_day("timestamp"), "weekend": is_weekend("timestamp")}
    )
    window = Window.partitionBy(*group_keys)
    deviation = F.abs(col(_BIKES_COLUMN) - col("usual_bikes"))
    median_deviation = percentile(deviation, 0.5, col("count")).over(window)
    outlier_counts = (
        bike_levels.groupBy(*group_keys, _BIKES_COLUMN)
        .count()
        .withColumn(
            "usual_bikes", percentile(_BIKES_COLUMN, 0.5, col("count")).over(window)
        )
        .withColumn("spread", greatest(median_deviation, lit(1.0)))
        .filter(deviation > mad_threshold * col("spread"))
    )
    return salted_join(
        bike_levels, outlier_counts, [*group_keys, _BIKES_COLUMN], ["timestamp"]
    ).select("stationcode", "timestamp", _BIKES_COLUMN, "usual_bikes", "spread")


def build_commune_rollup(readings: DataFrame) -> DataFrame:
    """Roll up station count, mean bikes and e-bike share to ``commune_day``, ``day`` and ``total``.

    Readings are pre-aggregated per station and day, so only those rows are expanded per level.
    """
    total_bikes = col("ebike").cast("long") + col("mechanical")
    station_days = (
        readings.filter(has_valid_bike_count())
        .groupBy(_COMMUNE_COLUMN, utc_date("timestamp").alias("day"), "stationcode")
        .agg(
            count("*").alias("readings"),
            F.sum(_BIKES_COLUMN).alias("bikes"),
            F.sum(when(total_bikes.isNotNull(), col("ebike"))).alias("electric"),
            F.sum(total_bikes).alias("both_kinds"),
        )
    )
    totals = station_days.rollup("day", _COMMUNE_COLUMN).agg(
        when(grouping("day") == 1, "total")
        .when(grouping(_COMMUNE_COLUMN) == 1, "day")
        .otherwise("commune_day")
        .alias("level"),
        count_distinct("stationcode").alias("stations"),
        F.sum("readings").alias("readings"),
        (F.sum("bikes") / F.sum("readings")).alias("mean_bikes"),
        try_divide(F.sum("electric"), F.sum("both_kinds")).alias("ebike_share"),
    )
    return totals.select(
        "level",
        _COMMUNE_COLUMN,
        "day",
        "stations",
        "readings",
        "mean_bikes",
        "ebike_share",
    )


def compute_hourly_fleet(readings: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Count the docked bikes per commune at each hour boundary.

    Each station contributes its latest reading, provided it is less than ``max_age_hours`` old.
    Instead of an as-of join, the last reading at or before each boundary is forward-filled into
    missing hours. The window holds one row per hour, regardless of polling frequency.
    """
    previous_microsecond = timestamp_micros(unix_micros("timestamp") - 1)
    valid_readings = readings.filter(has_valid_bike_count()).withColumn(
        "hour", period_number(previous_microsecond, HOUR) + 1
    )
    next_reading_hour = lead("hour").over(
        Window.partitionBy("stationcode").orderBy("hour")
    )
    return (
        max_row_per_group(
            valid_readings,
            ["stationcode", "hour"],
            ["timestamp", _BIKES_COLUMN, _COMMUNE_COLUMN],
        )
        .withColumn(
            "last_hour", least(next_reading_hour, col("hour") + max_age_hours) - 1
        )
        .withColumn("hour", explode(sequence("hour", "last_hour")))
        .groupBy(timestamp_seconds(col("hour") * HOUR).alias("as_of"), _COMMUNE_COLUMN)
        .agg(count("*").alias("stations"), F.sum(_BIKES_COLUMN).alias("bikes"))
    )


def rank_emptiest_stations(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` stations per commune that are most often empty while renting."""
    station_stats = (
        readings.filter(
            has_valid_bike_count()
            & col(_COMMUNE_COLUMN).isNotNull()
            & is_set("is_renting")
        )
        .groupBy(_COMMUNE_COLUMN, "stationcode")
        .agg(
            count("*").alias("readings"),
            (count_if(col(_BIKES_COLUMN) == 0) / count("*")).alias("empty_share"),
        )
    )
    emptiest = top_n_per_group(
        station_stats, [_COMMUNE_COLUMN], [desc("empty_share"), "stationcode"], top_n
    )
    return emptiest.select(
        _COMMUNE_COLUMN, "place", "stationcode", "readings", "empty_share"
    )


def build_occupancy_grid(readings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute the fill ratio per grid cell and UTC hour of day, for a heat map."""
    return (
        readings.filter(
            has_valid_bike_count() & (col("capacity") > 0) & has_valid_coordinates()
        )
        .groupBy(
            floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
            floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
            hour_of_day("timestamp").alias("hour_of_day"),
        )
        .agg(
            count_distinct("stationcode").alias("stations"),
            count("*").alias("readings"),
            (F.sum(_BIKES_COLUMN) / F.sum("capacity")).alias("fill"),
        )
    )

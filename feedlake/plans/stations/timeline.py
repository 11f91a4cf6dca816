"""Time series reports per station.

Each report deduplicates by station and timestamp, using partial aggregation before any shuffle,
then sorts within equal-sized range partitions to spread skewed stations across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from feedlake.functions import geo
from feedlake.functions.missing import all_not_null
from feedlake.functions.readings import SERVICE_FLAGS, has_valid_bike_count, is_set
from feedlake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    period_number,
    seconds_between,
    utc_date,
)
from feedlake.operators.ranking import max_row_per_group, packed_sort_key
from feedlake.operators.series import Series, add_row_numbers, range_partition_series

_READING_KEY_COLUMNS = ["stationcode", "timestamp"]


def get_bike_levels(readings: DataFrame) -> DataFrame:
    """Return the maximum valid ``numbikesavailable`` per station and timestamp."""
    return (
        readings.filter(has_valid_bike_count())
        .groupBy(*_READING_KEY_COLUMNS)
        .agg(F.max("numbikesavailable").alias("numbikesavailable"))
    )


def build_attribute_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and capacity.

    Reverting to earlier values creates a new version. Validity periods have no gaps or overlaps.
    """
    valid_readings = readings.filter(all_not_null("stationcode", "name", "capacity"))
    series, deduplicated = _slice_by_station(
        max_row_per_group(valid_readings, _READING_KEY_COLUMNS, ["capacity", "name"])
    )
    runs = series.runs(deduplicated, "name", "capacity")
    return add_row_numbers(runs, ["stationcode"], "timestamp", "version").selectExpr(
        "stationcode",
        "int(version) AS version",
        "name",
        "capacity",
        "timestamp AS valid_from",
        "next_start AS valid_to",
        "next_start IS NULL AS is_current",
    )


def detect_relocations(readings: DataFrame, min_distance_m: int = 25) -> DataFrame:
    """Detect station moves of at least ``min_distance_m`` between consecutive readings.

    Relocations affect any analysis that compares stations over time or maps them to neighbourhoods.
    """
    valid_readings = readings.filter(
        all_not_null("stationcode") & geo.has_valid_coordinates()
    )
    series, deduplicated = _slice_by_station(
        max_row_per_group(
            valid_readings, _READING_KEY_COLUMNS, ["longitude", "latitude"]
        )
    )
    lagged = series.with_previous(deduplicated, "longitude", "latitude")
    moves = lagged.filter(
        "longitude != previous.longitude OR latitude != previous.latitude"
    )
    endpoints = {
        "origin": geo.point("previous.longitude", "previous.latitude"),
        "spot": geo.point(),
    }
    return (
        moves.withColumns(endpoints)
        .withColumn("distance_m", geo.distance_metres("origin", "spot"))
        .filter(col("distance_m") >= min_distance_m)
        .selectExpr(
            "stationcode",
            "timestamp AS moved_at",
            "previous.longitude AS from_longitude",
            "previous.latitude AS from_latitude",
            "longitude",
            "latitude",
            "distance_m",
        )
    )


def find_stockout_periods(readings: DataFrame) -> DataFrame:
    """Find the periods in which a station was ``empty``, ``full`` or ``dead`` (no bikes or docks).

    A period ends at the station's next reading in a different state; until then ``ended_at`` is
    null. Timestamp ties are broken by highest bike count, then highest dock count.
    """
    bikes = col("numbikesavailable")
    docks = col("numdocksavailable")
    no_bikes = F.max(bikes) == 0
    no_docks = max_by(docks, packed_sort_key(bikes, docks)) == 0
    state = (
        when(no_bikes & no_docks, "dead").when(no_bikes, "empty").when(no_docks, "full")
    )
    grouped_readings = readings.filter(has_valid_bike_count() & (docks >= 0)).groupBy(
        *_READING_KEY_COLUMNS
    )
    series, states = _slice_by_station(grouped_readings.agg(state.alias("state")))
    periods = series.runs(states, "state")
    return periods.filter(all_not_null("state")).select(
        "stationcode",
        col("timestamp").alias("started_at"),
        "state",
        col("next_start").alias("ended_at"),
        col("length").alias("readings"),
        seconds_between("timestamp", "next_start").alias("duration_seconds"),
    )


def compute_daily_uptime(readings: DataFrame, max_age_seconds: int = HOUR) -> DataFrame:
    """Compute the fraction of covered time that each station was in service, per UTC day.

    Each state is forward-filled until the next reading, for at most ``max_age_seconds``. The result
    is time-weighted, so polling frequency does not bias it, and uncovered gaps count as neither
    uptime nor downtime.
    """
    installed, renting, returning = map(is_set, SERVICE_FLAGS)
    series, states = _slice_by_station(
        readings.filter(all_not_null("stationcode", *SERVICE_FLAGS))
        .groupBy(*_READING_KEY_COLUMNS)
        .agg(bool_and(installed & renting & returning).alias("in_service"))
    )
    start = unix_micros("timestamp")
    end = least(
        unix_micros("next.timestamp"), start + max_age_seconds * MICROS_PER_SECOND
    )
    day_numbers = sequence(
        period_number("timestamp", DAY), period_number(timestamp_micros(end - 1), DAY)
    )
    day_start = col("day_number") * (DAY * MICROS_PER_SECOND)
    overlap_micros = least(end, day_start + DAY * MICROS_PER_SECOND) - greatest(
        start, day_start
    )
    covered_micros = F.sum(overlap_micros)
    service_micros = F.sum(when(col("in_service"), overlap_micros).otherwise(0))
    return (
        series.with_next(states, "timestamp")
        .withColumn("day_number", explode(day_numbers))
        .groupBy(
            "stationcode",
            date_from_unix_date(col("day_number").cast("int")).alias("day"),
        )
        .agg(
            (covered_micros / MICROS_PER_SECOND).alias("covered_seconds"),
            (service_micros / MICROS_PER_SECOND).alias("service_seconds"),
            (service_micros / covered_micros).alias("uptime"),
        )
    )


def infer_bike_flows(readings: DataFrame) -> DataFrame:
    """Infer each station's daily arrivals and departures from deltas between consecutive readings.

    Trips that cancel out between two readings are not observed, so both counts are lower bounds.
    """
    delta = col("numbikesavailable") - col("previous.numbikesavailable")
    series, bike_levels = _slice_by_station(get_bike_levels(readings))
    return (
        series.with_previous(bike_levels, "numbikesavailable")
        .filter(col("previous").isNotNull())
        .groupBy("stationcode", utc_date("timestamp").alias("day"))
        .agg(
            count("*").alias("steps"),
            F.sum(greatest(delta, lit(0))).alias("arrivals"),
            F.sum(greatest(-delta, lit(0))).alias("departures"),
            F.sum(delta).alias("net_change"),
        )
    )


def _slice_by_station(readings: DataFrame) -> tuple[Series, DataFrame]:
    return range_partition_series(readings, ["stationcode"], "timestamp")

"""Station report deduplication, latest status and data freshness metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    when,
    xxhash64,
)

from feedlake.functions.missing import all_not_null
from feedlake.functions.readings import REPORT_COLUMNS
from feedlake.functions.times import (
    HOUR,
    parse_iso_timestamp,
    seconds_between,
    utc_date,
)
from feedlake.operators.profiling import QUANTILE_ACCURACY
from feedlake.operators.ranking import max_row_per_group

# 2 ** 13 HyperLogLog registers give distinct counts a standard error of about one percent.
_SKETCH_PRECISION = 13


def deduplicate_reports(readings: DataFrame) -> DataFrame:
    """Return one row per station report, with its first and last poll times and poll count."""
    return (
        _filter_with_report_key(readings)
        .select(*REPORT_COLUMNS, "timestamp")
        .distinct()
        .groupBy(*REPORT_COLUMNS)
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            count("*").alias("polls"),
        )
    )


def get_latest_status(readings: DataFrame) -> DataFrame:
    """Return the latest raw reading for each station, breaking ties by highest bike count."""
    count_columns = ["numbikesavailable", "numdocksavailable"]
    flag_columns = ["is_renting", "is_returning"]
    latest = max_row_per_group(
        readings.filter(all_not_null("stationcode")),
        ["stationcode"],
        ["timestamp", *count_columns, "capacity", "name", *flag_columns],
    )
    return latest.select(
        "stationcode", "name", "capacity", *count_columns, *flag_columns, "timestamp"
    )


def classify_freshness(
    readings: DataFrame, max_age_seconds: float = 6 * HOUR
) -> DataFrame:
    """Classify each station as ``live``, ``stale`` (polled, but no recent report) or ``gone``.

    The reference time is the latest timestamp in the dataset, not the wall clock.
    """
    stations = readings.groupBy("stationcode").agg(
        F.max("timestamp").alias("last_seen"),
        F.max(parse_iso_timestamp(col("duedate"))).alias("last_report"),
    )
    max_timestamp = readings.agg(F.max("timestamp")).scalar()
    status = (
        when(seconds_between("last_seen", max_timestamp) > max_age_seconds, "gone")
        .when(seconds_between("last_report", "last_seen") <= max_age_seconds, "live")
        .otherwise("stale")
    )
    return stations.filter(all_not_null("stationcode")).withColumn("status", status)


def estimate_daily_reports(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct stations and reports per commune and day.

    Only fixed-size HyperLogLog sketches are shuffled; exact counts would shuffle every report.
    """

    def estimate_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(xxhash64(*columns), _SKETCH_PRECISION)
        )

    return (
        _filter_with_report_key(readings)
        .groupBy("code_insee_commune", utc_date("timestamp").alias("day"))
        .agg(
            count("*").alias("readings"),
            estimate_distinct("stationcode").alias("stations"),
            estimate_distinct("stationcode", "duedate").alias("reports"),
        )
    )


def estimate_report_age(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of report age at poll time, in seconds, per commune."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    age_seconds = seconds_between(parse_iso_timestamp(col("duedate")), "timestamp")
    commune_stats = (
        readings.withColumn("age", age_seconds)
        .groupBy("code_insee_commune")
        .agg(
            count("age").alias("readings"),
            percentile_approx("age", list(quantiles.values()), QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("age").alias("max_age"),
        )
    )
    quantile_columns = (
        col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)
    )
    return commune_stats.filter("readings > 0").select(
        "code_insee_commune", "readings", *quantile_columns, "max_age"
    )


def _filter_with_report_key(readings: DataFrame) -> DataFrame:
    return readings.filter(all_not_null("stationcode", "duedate"))

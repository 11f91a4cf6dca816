"""Event-time window aggregations over the feed.

Each job is a streaming aggregation, so hot keys are partially aggregated before the shuffle, and
each logs only the windows updated by a micro-batch. By default there is no watermark: late messages
are always accepted and every window stays in state. Set ``max_lateness``, e.g. ``"12 hours"``, to
evict older windows from state at the cost of dropping messages that arrive later than that.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, window
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.readings import has_valid_bike_count
from feedlake.functions.times import MINUTE, seconds_between
from feedlake.operators.snapshots import flatten_snapshots
from feedlake.sources.changelog import Changelog
from feedlake.streaming.sinks import StreamConfig, write_to_changelog

_WINDOW_BOUND_EXPRS = ["window.start AS window_start", "window.end AS window_end"]


def count_station_windows(
    messages: DataFrame,
    folder: str,
    run: StreamConfig,
    length: str = "1 minute",
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Count each station's readings per tumbling window. Null station codes form their own group."""
    windowed_df = (
        _extract_readings(messages, ["stationcode"], max_lateness)
        .groupBy("stationcode", window("timestamp", length))
        .count()
        .selectExpr("stationcode", *_WINDOW_BOUND_EXPRS, "count AS readings")
    )
    return write_to_changelog(
        windowed_df,
        _open_changelog(windowed_df.sparkSession, folder, "stationcode"),
        run,
    )


def read_station_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current result of ``count_station_windows``."""
    return _open_changelog(spark, folder, "stationcode").read()


def track_commune_availability(
    messages: DataFrame,
    folder: str,
    run: StreamConfig,
    length: str = "15 minutes",
    slide: str = "5 minutes",
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Track each commune's mean bike count and share of zero-bike readings over sliding windows."""
    columns = ["stationcode", "numbikesavailable", "code_insee_commune"]
    windowed_df = (
        _extract_readings(messages, columns, max_lateness)
        .filter(has_valid_bike_count())
        .groupBy("code_insee_commune", window("timestamp", length, slide))
        .agg(
            count("*").alias("readings"),
            avg("numbikesavailable").alias("mean_bikes"),
            avg((col("numbikesavailable") == 0).cast("int")).alias("empty_share"),
        )
        .selectExpr(
            "code_insee_commune",
            *_WINDOW_BOUND_EXPRS,
            "readings",
            "mean_bikes",
            "empty_share",
        )
    )
    return write_to_changelog(
        windowed_df,
        _open_changelog(windowed_df.sparkSession, folder, "code_insee_commune"),
        run,
    )


def read_commune_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current result of ``track_commune_availability``."""
    return _open_changelog(spark, folder, "code_insee_commune").read()


def track_coverage(
    messages: DataFrame,
    folder: str,
    run: StreamConfig,
    max_gap_seconds: int = 30 * MINUTE,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Track each station's sessions: runs of readings with no gap over ``max_gap_seconds``.

    A session window would shuffle all of a station's readings to one task, and does not support
    update mode. The state instead uses tumbling windows as long as the maximum gap. A session
    cannot be split inside such a window, so ``read_coverage`` only has to merge the windows.
    """
    windowed_df = (
        _extract_readings(messages, ["stationcode"], max_lateness)
        .filter(col("stationcode").isNotNull())
        .groupBy("stationcode", window("timestamp", f"{max_gap_seconds} seconds"))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            count("*").alias("readings"),
        )
        .selectExpr(
            "stationcode", *_WINDOW_BOUND_EXPRS, "first_seen", "last_seen", "readings"
        )
    )
    return write_to_changelog(
        windowed_df,
        _open_changelog(windowed_df.sparkSession, folder, "stationcode"),
        run,
    )


def read_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current result of ``track_coverage``, with one row per station and session."""
    station_window = Window.partitionBy("stationcode").orderBy("window_start")
    gap_seconds = seconds_between(lag("last_seen").over(station_window), "first_seen")
    return (
        _open_changelog(spark, folder, "stationcode")
        .read()
        .withColumn(
            "breaks", gap_seconds > seconds_between("window_start", "window_end")
        )
        .withColumn("stretch", count_if("breaks").over(station_window))
        .groupBy("stationcode", "stretch")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("readings").alias("readings"),
        )
        .drop("stretch")
    )


def _open_changelog(spark: SparkSession, folder: str, key_column: str) -> Changelog:
    return Changelog(spark, folder, [key_column], "window_start")


def _extract_readings(
    messages: DataFrame, columns: list[str], max_lateness: str | None
) -> DataFrame:
    readings = flatten_snapshots(messages, [*columns, "timestamp"])
    return (
        readings.withWatermark("timestamp", max_lateness) if max_lateness else readings
    )

"""Next-hour predictions per station, with the last 24 hours held out as the test set.

Each model is shared by all stations. Station-specific behaviour is captured by features: the bike
count at the end of the previous hour and historical averages for the same hour of day.
To avoid leakage, features are computed from earlier hours only, in both training and testing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    pmod,
    unix_micros,
)

from feedlake.functions.readings import has_valid_bike_count
from feedlake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    hour_of_day,
    hour_start,
    is_weekend,
    seconds_between,
)
from feedlake.operators.learning import fit_predictor
from feedlake.operators.ranking import packed_sort_key
from feedlake.sources.scratch import materialize

TEST_HOURS = 24


def forecast_bikes(readings: DataFrame) -> DataFrame:
    """Return the actual, previous and predicted mean bike count per station and test hour."""
    hourly_features = _build_hourly_features(readings)
    feature_columns = _to_feature_columns(
        "last_bikes - previous_bikes",
        "coalesce(step_on_like_days, step_on_all_days, 0)",
        "coalesce(step_on_all_days, 0)",
        "coalesce(level_on_like_days - last_bikes, 0)",
        "coalesce(level_on_all_days - last_bikes, 0)",
        "coalesce(previous_bikes - earlier_bikes, 0)",
    )
    delta = col("actual_bikes") - col("last_bikes")
    predicted_delta = fit_predictor(
        hourly_features.filter("NOT is_test"), delta, feature_columns, fallback=0
    )
    return hourly_features.filter("is_test").select(
        "stationcode",
        "hour_start",
        "actual_bikes",
        "previous_bikes",
        greatest(col("last_bikes") + predicted_delta, lit(0.0)).alias(
            "predicted_bikes"
        ),
    )


def stockout_risk(readings: DataFrame) -> DataFrame:
    """Return the ``ran_empty`` label and predicted stockout ``risk`` per station and test hour."""
    hourly_features = _build_hourly_features(readings)
    feature_columns = _to_feature_columns(
        "int(last_bikes = 0)",
        "int(was_empty)",
        "log1p(last_bikes)",
        "log1p(previous_bikes)",
        "log1p(greatest(last_bikes + coalesce(step_on_like_days, step_on_all_days, 0), 0))",
        "log1p(coalesce(level_on_like_days, level_on_all_days, last_bikes))",
        "coalesce(empty_on_all_days, int(was_empty))",
    )
    risk = fit_predictor(
        hourly_features.filter("NOT is_test"),
        col("ran_empty"),
        feature_columns,
        fallback=0.5,
        probability=True,
    )
    return hourly_features.filter("is_test").select(
        "stationcode", "hour_start", "ran_empty", risk.alias("risk")
    )


def _build_hourly_features(readings: DataFrame) -> DataFrame:
    """Build lag and historical mean features for each station-hour whose prior hour has readings.

    The windows run over hourly aggregates, so frequently polled stations do not cause skew.
    """
    bikes = col("numbikesavailable")
    micros_into_hour = pmod(unix_micros("timestamp"), HOUR * MICROS_PER_SECOND)
    valid_readings = readings.filter(has_valid_bike_count())
    hourly_stats = valid_readings.groupBy(
        "stationcode", hour_start("timestamp").alias("hour_start")
    ).agg(
        avg(bikes).alias("actual_bikes"),
        (F.min(bikes) == 0).alias("ran_empty"),
        max_by(bikes, packed_sort_key(micros_into_hour, bikes)).alias("closing_bikes"),
    )
    station_window = Window.partitionBy("stationcode").orderBy("hour_start")
    examples = hourly_stats.withColumns(
        {
            "previous_start": lag("hour_start").over(station_window),
            "previous_bikes": lag("actual_bikes").over(station_window),
            "earlier_bikes": lag("actual_bikes", 2).over(station_window),
            "last_bikes": lag("closing_bikes").over(station_window),
            "was_empty": lag("ran_empty").over(station_window),
            "hour_of_day": hour_of_day("hour_start"),
            "weekend": is_weekend("hour_start"),
        }
    ).filter(seconds_between("previous_start", "hour_start") == HOUR)

    def historical_mean(value: Column, *extra_keys: str) -> Column:
        window = Window.partitionBy("stationcode", "hour_of_day", *extra_keys).orderBy(
            "hour_start"
        )
        return avg(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    level = col("actual_bikes")
    delta = level - col("last_bikes")
    last_hour = valid_readings.agg(hour_start(F.max("timestamp"))).scalar()
    return materialize(
        examples.withColumns(
            {
                "step_on_all_days": historical_mean(delta),
                "level_on_all_days": historical_mean(level),
                "empty_on_all_days": historical_mean(col("ran_empty").cast("int")),
                "step_on_like_days": historical_mean(delta, "weekend"),
                "level_on_like_days": historical_mean(level, "weekend"),
                "is_test": seconds_between("hour_start", last_hour) < TEST_HOURS * HOUR,
            }
        )
    )


def _to_feature_columns(*expressions: str) -> list[Column]:
    return [expr(expression) for expression in expressions]

"""Stockout and refill alerts for stations, with corrections for late-arriving messages.

A late reading falls between two stored ones and can raise or retract an alert on the next reading,
so the job needs a station's history rather than its last value. That would be unbounded state for
a busy station, so it is stored in Parquet instead, in three subfolders of the job's folder:

``latest``  each station's latest bike level, which is enough to process in-order readings
``levels``  a changelog of current and previous bike counts, read only as far back as a late reading
``alerts``  a changelog of alerts, in which a null ``alert`` retracts an earlier one
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.missing import all_not_null
from feedlake.functions.readings import has_valid_bike_count
from feedlake.functions.times import HOUR, period_number
from feedlake.operators.reuse import kept
from feedlake.operators.series import range_partition_series
from feedlake.operators.snapshots import flatten_snapshots
from feedlake.schemas import to_ddl
from feedlake.sources.changelog import TAIL_GLOB, Changelog
from feedlake.sources.datasets import create_inline_table
from feedlake.sources.scratch import materialize, passing_scratch
from feedlake.streaming.sinks import (
    StreamConfig,
    for_each_batch,
    require_output_matches_checkpoint,
)

_READING_KEY_COLUMNS = ["stationcode", "timestamp"]
_BIKE_LEVEL_SCHEMA = {
    "stationcode": "STRING",
    "timestamp": "TIMESTAMP",
    "bikes": "INT",
    "previous_bikes": "INT",
}


def raise_stockout_alerts(
    messages: DataFrame, folder: str, config: StreamConfig
) -> StreamingQuery:
    """Log ``emptied`` when a station's bike count drops to 0, and ``refilled`` when it recovers.

    Each batch reads only state written by earlier batches, so it is safe to interrupt and replay.
    """

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        levels = readings.groupBy(*_READING_KEY_COLUMNS).agg(
            F.max("numbikesavailable").alias("bikes")
        )
        with passing_scratch(readings.sparkSession), kept(levels):
            _apply_batch(levels, folder, batch_id)

    require_output_matches_checkpoint(
        messages.sparkSession, f"{folder}/alerts", TAIL_GLOB, config
    )
    readings = flatten_snapshots(messages, [*_READING_KEY_COLUMNS, "numbikesavailable"])
    return for_each_batch(
        readings.filter(has_valid_bike_count()), process_batch, config
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts that have not been retracted."""
    return _open_changelog(spark, folder, "alerts").read().filter(all_not_null("alert"))


def _apply_batch(incoming_levels: DataFrame, folder: str, batch_id: int) -> None:
    spark = incoming_levels.sparkSession
    history = _open_changelog(spark, folder, "levels")
    latest_levels = stored_levels = create_inline_table(spark, [], _BIKE_LEVEL_SCHEMA)
    if batch_id:
        latest_levels = spark.read.schema(to_ddl(_BIKE_LEVEL_SCHEMA)).parquet(
            _latest_slot_path(folder, batch_id - 1)
        )
        stored_levels = _load_stored_levels(
            incoming_levels, latest_levels, history, batch_id
        )
    changes = materialize(_find_changed_levels(incoming_levels, stored_levels))
    history.log(changes.select(*_BIKE_LEVEL_SCHEMA), batch_id)

    labeled_changes = changes.withColumn("alert", _build_alert_column(""))
    alerts = labeled_changes.filter(
        all_not_null("alert") | _build_alert_column("was.").isNotNull()
    )
    _open_changelog(spark, folder, "alerts").log(
        alerts.select(*_READING_KEY_COLUMNS, "alert", "bikes", "previous_bikes"),
        batch_id,
    )

    combined = latest_levels.withColumn("is_new", lit(False)).union(
        changes.select(*_BIKE_LEVEL_SCHEMA, lit(True))
    )
    latest_record = F.max(
        struct("timestamp", "is_new", "bikes", "previous_bikes")
    ).alias("newest")
    updated_levels = (
        combined.groupBy("stationcode")
        .agg(latest_record)
        .select("stationcode", "newest.*")
    )
    updated_levels.select(*_BIKE_LEVEL_SCHEMA).write.parquet(
        _latest_slot_path(folder, batch_id), mode="overwrite"
    )


def _load_stored_levels(
    incoming_levels: DataFrame,
    latest_levels: DataFrame,
    history: Changelog,
    batch_id: int,
) -> DataFrame:
    """Load each incoming station's latest stored level and all since its earliest incoming one."""
    start_times = incoming_levels.groupBy("stationcode").agg(
        F.min("timestamp").alias("since")
    )
    stored_levels = latest_levels.join(start_times, "stationcode")
    is_affected = col("timestamp") >= col("since")
    earliest_late_hour = (
        stored_levels.filter(is_affected)
        .agg(F.min(period_number("since", HOUR)))
        .first()[0]
    )
    if earliest_late_hour is not None:
        historical_levels = history.read(
            earliest_late_hour, before_batch=batch_id
        ).join(start_times, "stationcode")
        stored_levels = stored_levels.unionByName(historical_levels.filter(is_affected))
    return stored_levels.drop("since")


def _find_changed_levels(
    incoming_levels: DataFrame, stored_levels: DataFrame
) -> DataFrame:
    """Return new or changed levels, with any previously stored values in the ``was`` column."""
    existing_levels = stored_levels.withColumn(
        "was", struct("bikes", "previous_bikes")
    ).drop("previous_bikes")
    combined = existing_levels.unionByName(incoming_levels, allowMissingColumns=True)
    levels = combined.groupBy(*_READING_KEY_COLUMNS).agg(
        F.max("bikes").alias("bikes"), F.max("was").alias("was")
    )
    # Seed each station with a row holding the count before its stored levels, in place of older history.
    seed_rows = combined.groupBy("stationcode").agg(
        timestamp_micros(unix_micros(F.min("timestamp")) - 1).alias("timestamp"),
        min_by("was.previous_bikes", when(all_not_null("was"), col("timestamp"))).alias(
            "bikes"
        ),
    )
    series, partitioned_levels = range_partition_series(
        levels.unionByName(seed_rows, allowMissingColumns=True),
        ["stationcode"],
        "timestamp",
    )
    return (
        series.with_previous(partitioned_levels, "bikes")
        .filter(all_not_null("previous"))
        .select(
            *_READING_KEY_COLUMNS,
            "bikes",
            col("previous.bikes").alias("previous_bikes"),
            "was",
        )
        .filter(~struct("bikes", "previous_bikes").eqNullSafe(col("was")))
    )


def _build_alert_column(prefix: str) -> Column:
    """Derive the alert type from the ``bikes`` and ``previous_bikes`` columns under ``prefix``."""
    bikes = col(f"{prefix}bikes")
    previous_bikes = col(f"{prefix}previous_bikes")
    return when((bikes == 0) & ~previous_bikes.eqNullSafe(0), "emptied").when(
        (bikes > 0) & (previous_bikes == 0), "refilled"
    )


def _open_changelog(spark: SparkSession, folder: str, name: str) -> Changelog:
    return Changelog(spark, f"{folder}/{name}", ["stationcode"], "timestamp")


def _latest_slot_path(folder: str, batch_id: int) -> str:
    return f"{folder}/latest/slot-{batch_id % 2}"

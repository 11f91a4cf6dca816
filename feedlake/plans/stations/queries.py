"""Entry points that run station reports and models on a data directory's ``station_readings``."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.stations import (
    availability,
    forecasting,
    proximity,
    status,
    timeline,
    usage,
)
from feedlake.sources.datasets import read_dataset


def station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated polls of an unchanged station report."""
    return status.deduplicate_reports(_read_station_readings(spark, data_dir))


def station_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station."""
    return status.get_latest_status(_read_station_readings(spark, data_dir))


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stations that are no longer in the feed or whose reports are stale."""
    return status.classify_freshness(_read_station_readings(spark, data_dir))


def approx_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and report counts per commune and day."""
    return status.estimate_daily_reports(_read_station_readings(spark, data_dir))


def approx_report_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of report age at poll time per commune."""
    return status.estimate_report_age(_read_station_readings(spark, data_dir))


def station_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when and how far stations have moved."""
    return timeline.detect_relocations(_read_station_readings(spark, data_dir))


def station_stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station had no bikes or no free docks."""
    return timeline.find_stockout_periods(_read_station_readings(spark, data_dir))


def station_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily uptime ratio."""
    return timeline.compute_daily_uptime(_read_station_readings(spark, data_dir))


def station_bike_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each station's daily departures and arrivals."""
    return timeline.infer_bike_flows(_read_station_readings(spark, data_dir))


def station_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bike availability per station and hour."""
    return availability.aggregate_hourly_availability(
        _read_station_readings(spark, data_dir)
    )


def station_rider_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bike and dock availability probabilities by station, hour of day and weekend flag."""
    return availability.compute_availability_probability(
        _read_station_readings(spark, data_dir)
    )


def station_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers for their station and time of day."""
    return availability.detect_anomalies(_read_station_readings(spark, data_dir))


def commune_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up station count, mean bikes and e-bike share per commune and day, with totals."""
    return availability.build_commune_rollup(_read_station_readings(spark, data_dir))


def commune_hourly_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the docked bikes per commune at each hour boundary."""
    return availability.compute_hourly_fleet(_read_station_readings(spark, data_dir))


def commune_emptiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three stations per commune that are most often empty while renting."""
    return availability.rank_emptiest_stations(_read_station_readings(spark, data_dir))


def availability_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station fill ratio per grid cell and hour of day."""
    return availability.build_occupancy_grid(_read_station_readings(spark, data_dir))


def station_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within one kilometre."""
    return proximity.find_nearest_neighbours(_read_station_readings(spark, data_dir))


def empty_station_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station with bikes for each station that is empty at the end of an hour."""
    return proximity.find_alternatives_when_empty(
        _read_station_readings(spark, data_dir)
    )


def station_walk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into walkable clusters, linking those at most 300 metres apart."""
    return proximity.find_walk_clusters(_read_station_readings(spark, data_dir))


def rebalancing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match nearly full stations with nearly empty neighbours and compute the bikes to move."""
    return proximity.plan_rebalancing_moves(_read_station_readings(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their daily occupancy profile."""
    return usage.cluster_stations_by_usage(_read_station_readings(spark, data_dir))


def station_bikes_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next-hour bike count over the last 24 hours of data."""
    return forecasting.forecast_bikes(_read_station_readings(spark, data_dir))


def station_stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's next-hour stockout risk over the last 24 hours of data."""
    return forecasting.stockout_risk(_read_station_readings(spark, data_dir))


def _read_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "station_readings")

"""Tests that approximate queries and ML models stay within their error bounds on sample data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from feedlake.plans.charts import sound
from feedlake.plans.charts import queries as charts
from feedlake.plans.stations import forecasting, usage
from feedlake.plans.stations import queries as stations
from feedlake.plans.stations.duckdb_sql import REPORT_TIME_SQL
from feedlake.sources.datasets import read_dataset
from tests.builders import (
    time_at,
    make_entries_df,
    make_reading,
    readings,
    collect_rows,
)
from tests.comparison import assert_matches_sql, connect

VALID_READINGS_SQL = (
    "station_readings WHERE stationcode IS NOT NULL AND numbikesavailable >= 0"
)

TEST_HOURS_SQL = f"""(
WITH hours AS (
    SELECT stationcode, date_trunc('hour', timestamp) AS hour_start,
           avg(numbikesavailable) AS actual_bikes, min(numbikesavailable) = 0 AS ran_empty
    FROM {VALID_READINGS_SQL} GROUP BY ALL
)
SELECT a.*, b.actual_bikes AS previous_bikes
FROM hours AS a JOIN hours AS b
  ON a.stationcode = b.stationcode AND a.hour_start = b.hour_start + INTERVAL 1 HOUR
WHERE a.hour_start > (SELECT max(hour_start) FROM hours) - INTERVAL 24 HOUR)"""


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def database(data_dir):
    return connect(data_dir)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def assert_quantile(values, quantile, estimate):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def assert_clusters(vectors, assignments, num_clusters):
    """Assert that distances are measured to the centroids and the clusters explain most variance."""
    assert sorted(assignments.index) == sorted(vectors.index)
    assert set(assignments["cluster"]) == set(range(num_clusters))
    vectors = vectors.loc[assignments.index]
    centroids = vectors.groupby(assignments["cluster"]).transform("mean")
    assert np.allclose(
        assignments["distance"], np.linalg.norm(vectors - centroids, axis=1)
    )
    assert (assignments["distance"] ** 2).sum() <= 0.4 * (
        (vectors - vectors.mean()) ** 2
    ).sum().sum()


def load_expected_audio_features(database):
    avg_exprs = ", ".join(f"avg({name})" for name in sound.SIMILARITY_FEATURES)
    range_filter = " AND ".join(
        f"{name} BETWEEN 0 AND 1" for name in sound.SIMILARITY_FEATURES
    )
    tracks = database.sql(
        f"SELECT track_id, {avg_exprs} FROM chart_entries"
        f" WHERE track_id IS NOT NULL AND {range_filter} GROUP BY track_id"
    )
    return tracks.df().set_index("track_id")


def test_column_summary(spark, data_dir, database):
    summary = charts.chart_summary(spark, data_dir).collect()
    entries = database.sql("SELECT * FROM chart_entries").df()
    assert len(summary) == 17
    for row in summary:
        values = entries[row.column_name].dropna().to_numpy(float)
        expected = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        )
        assert (*row[1:5], row.max_number) == pytest.approx(expected)
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert_quantile(values, quantile, estimate)


def test_report_ages(spark, data_dir, database):
    ages = database.sql(
        f"""SELECT code_insee_commune, list((epoch_us(timestamp) - epoch_us(reported)) / 1e6)
            FROM (SELECT *, {REPORT_TIME_SQL} AS reported FROM station_readings)
            WHERE reported IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    actual = {
        row[0]: row for row in stations.approx_report_age(spark, data_dir).collect()
    }
    assert len(actual) == len(ages)
    for commune, values in ages:
        row = actual[commune]
        assert (row.readings, row.max_age) == (len(values), max(values))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert_quantile(values, quantile, estimate)


def test_daily_report_counts(spark, data_dir, database):
    expected = database.sql(
        """SELECT code_insee_commune, timestamp::DATE, count(*), count(DISTINCT stationcode),
                  count(DISTINCT (stationcode, duedate))
           FROM station_readings WHERE stationcode || duedate IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(stations.approx_daily_reports(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for row in expected:
        assert actual[row[:2]][0] == row[2]
        assert actual[row[:2]][1:] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_usage_clusters(spark, data_dir, database):
    fill_ratios = database.sql(f"""SELECT stationcode, hour(timestamp) AS hour,
                   avg(least(numbikesavailable / capacity, 1)) AS fill
            FROM {VALID_READINGS_SQL} AND capacity > 0 GROUP BY ALL""").df()
    hourly_fill = fill_ratios.pivot(
        index="hour", columns="stationcode", values="fill"
    ).reindex(range(24))
    profiles = hourly_fill.fillna(hourly_fill.mean()).T
    assignments = (
        stations.station_usage_clusters(spark, data_dir)
        .toPandas()
        .set_index("stationcode")
    )
    assert_clusters(profiles, assignments, 4)
    assert np.allclose(
        assignments["mean_fill"], profiles.mean(axis=1)[assignments.index]
    )


def test_sound_clusters(spark, data_dir, database):
    assignments = (
        charts.chart_sound_clusters(spark, data_dir).toPandas().set_index("track_id")
    )
    assert_clusters(load_expected_audio_features(database), assignments, 6)


def test_similar_tracks(spark, data_dir, database):
    features = load_expected_audio_features(database)
    points = features.to_numpy()
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    actual = (
        charts.chart_similar_tracks(spark, data_dir)
        .orderBy("track_id", "place")
        .toPandas()
    )
    track_idx, neighbour_idx = (
        features.index.get_indexer(actual[name]) for name in ("track_id", "neighbour")
    )
    assert actual["place"].tolist() == [1, 2, 3, 4, 5] * len(features)
    assert (actual.groupby("track_id")["distance"].diff().dropna() >= 0).all()
    assert np.allclose(actual["distance"], distances[track_idx, neighbour_idx])
    assert (
        actual["distance"] <= np.sort(distances)[track_idx, 5] + 1e-6
    ).mean() >= 0.95


def test_forecast_beats_previous_hour_baseline(spark, data_dir, database):
    forecast_df = stations.station_bikes_forecast(spark, data_dir)
    reference_sql = f"SELECT stationcode, hour_start, actual_bikes, previous_bikes FROM {TEST_HOURS_SQL}"
    assert_matches_sql(forecast_df.drop("predicted_bikes"), database, reference_sql)
    actual, previous, predicted = np.array(
        [row[2:] for row in collect_rows(forecast_df)]
    ).T
    assert (predicted >= 0).all()
    assert rmse(predicted - actual) <= 0.95 * rmse(previous - actual)


def test_stockout_risk_meets_auc_and_brier_score_thresholds(spark, data_dir, database):
    risk_df = stations.station_stockout_risk(spark, data_dir)
    reference_sql = f"SELECT stationcode, hour_start, ran_empty FROM {TEST_HOURS_SQL}"
    assert_matches_sql(risk_df.drop("risk"), database, reference_sql)
    labels, risk = np.array(collect_rows(risk_df, "ran_empty", "risk")).T
    assert ((0 <= risk) & (risk <= 1)).all()
    assert np.greater.outer(risk[labels == 1], risk[labels == 0]).mean() >= 0.85
    assert rmse(risk - labels) ** 2 <= 0.8 * labels.var()


def test_popularity_model_beats_mean_baseline(spark, data_dir, database):
    predictions_df = charts.chart_popularity_model(spark, data_dir)
    reference_sql = """
        SELECT track_id, if(min(release_date) >= '2023-01-01', 'test', 'train') AS split,
               avg(popularity) AS actual
        FROM chart_entries WHERE track_id || popularity || release_date IS NOT NULL GROUP BY 1"""
    assert_matches_sql(predictions_df.drop("predicted"), database, reference_sql)
    tracks = predictions_df.toPandas()
    train = tracks[tracks["split"] == "train"]
    test = tracks[tracks["split"] == "test"]
    assert tracks["predicted"].between(0, 100).all()
    baseline_rmse = rmse(test["actual"] - train["actual"].mean())
    assert rmse(test["actual"] - test["predicted"]) <= 0.75 * baseline_rmse


@pytest.mark.parametrize(
    "predict", [forecasting.forecast_bikes, forecasting.stockout_risk]
)
def test_predictions_have_no_leakage_from_current_or_future_hours(
    spark, data_root, predict
):
    readings_df = read_dataset(spark, f"{data_root}/sf0.01", "station_readings")
    cutoff = time_at(days=6, hours=12)
    bikes = col("numbikesavailable")
    zeroed_bikes = when((col("timestamp") >= cutoff) & (bikes > 0), 0).otherwise(bikes)
    original, perturbed = (
        {row[:2]: row[-1] for row in collect_rows(predict(df)) if row[1] <= cutoff}
        for df in (
            readings_df,
            readings_df.withColumn("numbikesavailable", zeroed_bikes),
        )
    )
    assert any(hour == cutoff for _, hour in original)
    assert perturbed == pytest.approx(original)


def test_popularity_predictions_have_no_leakage_from_test_labels(spark, data_root):
    entries_df = read_dataset(spark, f"{data_root}/sf0.01", "chart_entries")
    original_df = sound.predict_popularity(entries_df)
    test_ids = [
        track_id
        for track_id, split in collect_rows(original_df, "track_id", "split")
        if split == "test"
    ]
    masked_popularity = col("popularity") * (~col("track_id").isin(test_ids)).cast(
        "int"
    )
    perturbed_df = sound.predict_popularity(
        entries_df.withColumn("popularity", masked_popularity)
    )
    predictions = [
        dict(collect_rows(df, "track_id", "predicted"))
        for df in (original_df, perturbed_df)
    ]
    assert predictions[1] == pytest.approx(predictions[0])


@pytest.mark.parametrize("hours", [2, 26, 27, 40])
def test_predictions_stay_in_range_with_short_history(spark, hours):
    readings_df = readings(
        spark,
        *(make_reading("A", time_at(hours=hour), hour % 2) for hour in range(hours)),
    )
    for predict in (forecasting.forecast_bikes, forecasting.stockout_risk):
        predictions = [row[-1] for row in collect_rows(predict(readings_df))]
        assert len(predictions) == min(hours - 1, 24)
        assert all(0 <= value <= 2 for value in predictions)


def test_popularity_falls_back_to_training_mean_without_valid_features(spark):
    tracks = [("a", 10, 2020), ("b", 30, 2020), ("c", 99, 2024)]
    rows = [
        {
            "track_id": track_id,
            "popularity": popularity,
            "release_date": date(year, 1, 1),
            "af_tempo": np.nan,
        }
        for track_id, popularity, year in tracks
    ]
    predictions_df = sound.predict_popularity(
        make_entries_df(spark, *rows, *rows[:1] * 5)
    )
    assert [row.predicted for row in predictions_df.collect()] == pytest.approx(
        [20] * 3, abs=0.1
    )


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    readings_df = readings(
        spark,
        make_reading("A", bikes=40),
        make_reading("B", bikes=20),
        make_reading("C", bikes=0),
    )
    actual = {
        code: rest
        for code, *rest in collect_rows(usage.cluster_stations_by_usage(readings_df))
    }
    assert actual["A"] == actual["B"] == [1.0, actual["A"][1], 0.0]
    assert actual["C"] == [0.0, 1 - actual["A"][1], 0.0]

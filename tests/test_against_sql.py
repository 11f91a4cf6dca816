"""End-to-end query tests against DuckDB reference SQL, on sample data and empty datasets."""

import re

import pytest

from feedlake.plans.charts import queries as charts
from feedlake.plans.feed import queries as feed
from feedlake.plans.stations import queries as stations
from feedlake.sources.datasets import DATASET_SCHEMAS, dataset_path, create_inline_table
from feedlake.streaming import queries as streaming
from tests.comparison import connect

TABLES_WITHOUT_REFERENCE_SQL = [
    charts.chart_extract,
    charts.chart_popularity_model,
    charts.chart_sound_clusters,
    charts.chart_similar_tracks,
    feed.publish_api_responses,
    feed.readings_to_messages,
    stations.approx_daily_reports,
    stations.approx_report_age,
    stations.station_usage_clusters,
    stations.station_bikes_forecast,
    stations.station_stockout_risk,
    streaming.feed_shallow_to_lake,
    streaming.feed_console_preview,
]


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for name, columns in DATASET_SCHEMAS.items():
        create_inline_table(spark, [], columns).write.parquet(
            dataset_path(empty_dir, name)
        )
    return empty_dir


@pytest.fixture(scope="module", params=["sample", "empty"])
def data_dir(request, data_root, empty_data):
    return f"{data_root}/sf0.01" if request.param == "sample" else empty_data


@pytest.fixture(scope="module")
def database(data_dir):
    return connect(data_dir)


@pytest.mark.parametrize("query", TABLES_WITHOUT_REFERENCE_SQL)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_summary_of_empty_input_lists_every_column(spark, empty_data):
    summary = charts.chart_summary(spark, empty_data).collect()
    assert [row[1:] for row in summary] == [(0, *[None] * 7)] * 17

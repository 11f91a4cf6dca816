import base64
import itertools
import threading
import time
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedlake.operators.reuse import STORAGE_LEVELS
from feedlake.plans.warehouse import (
    lake_upkeep,
    models,
    row_ids,
)
from feedlake.schemas import NOTIFICATION_SCHEMA, READING_SCHEMA
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming.ingest import ingest_readings
from tests.builders import (
    START_TIME,
    assert_rows,
    time_at,
    make_messages_df,
    make_reading,
    readings,
    make_record,
    collect_rows,
    make_snapshot,
)


def test_mart_merge_is_idempotent_for_out_of_order_messages(spark, output):
    mart = VersionedTable(spark, output)
    models.initialize_mart(
        readings(spark, make_reading("A", name=None), make_reading("B")), mart
    )
    messages_df = make_messages_df(
        spark,
        make_snapshot(make_record("A"), make_record("C")),
        make_snapshot(make_record("A"), None),
    )
    for batch_df in (messages_df.filter("msg_offset = 1"), messages_df, messages_df):
        models.merge_into_mart(batch_df, mart)
    assert mart.version() == 3
    assert collect_rows(
        spark.read.parquet(mart.beside(3, "offsets")), "first", "last"
    ) == [(0, 1)]
    assert_rows(
        mart.read(),
        [
            ("A", None, 1, 3, "updated"),
            ("B", "Town hall", 1, 1, "unchanged"),
            ("C", None, 0, 1, "inserted"),
            (None, None, 0, 0, "unchanged"),
        ],
    )


def test_finds_polling_gaps_exceeding_threshold(spark):
    seconds = [0, 60, 60, 120.5, 121, 300_000]
    lake_df = readings(
        spark, *(make_reading(None, time_at(seconds=s)) for s in seconds)
    )
    assert_rows(
        lake_upkeep.find_polling_gaps(lake_df),
        [
            (time_at(seconds=start), time_at(seconds=end), end - start)
            for start, end in ((60, 120.5), (121, 300_000))
        ],
    )


def test_network_coverage_is_fraction_of_reported_station_count(spark):
    first_hour_readings = [
        make_reading("A"),
        make_reading("A"),
        make_reading(None, total_count=4),
    ]
    lake_df = readings(
        spark, *first_hour_readings, make_reading("A", time_at(hours=1), total_count=0)
    )
    coverage_df = lake_upkeep.compute_network_coverage(lake_df)
    assert_rows(coverage_df, [(START_TIME, 1, 4, 0.25), (time_at(hours=1), 1, 0, None)])


@pytest.mark.parametrize(
    ("size", "seen"), [(0, (0, None, None)), (1000, (1000, 0, 999))]
)
def test_id_ranges_are_unpersisted_after_scan(spark, size, seen):
    initial_persisted_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert_rows(
        row_ids.scan_persisted_id_range(spark, size),
        [
            (level, pass_number, *seen)
            for level in ("default", "disk_only")
            for pass_number in (1, 2)
        ],
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_persisted_count


def test_repeated_scans_read_from_cache_at_each_storage_level(spark, monkeypatch):
    computed_row_count = spark.sparkContext.accumulator(0)
    storage_levels = []
    original_range = spark.range

    def count_rows(batches):
        for batch in batches:
            computed_row_count.add(len(batch))
            yield batch

    def record_level_and_unpersist(df):
        storage_levels.append(df.storageLevel)
        return original_unpersist(df)

    original_unpersist = type(original_range(0)).unpersist
    monkeypatch.setattr(
        type(original_range(0)), "unpersist", record_level_and_unpersist
    )
    monkeypatch.setattr(
        spark, "range", lambda n: original_range(n).mapInArrow(count_rows, "id LONG")
    )
    row_ids.scan_persisted_id_range(spark, 100, passes=3)
    assert computed_row_count.value == 100 * len(STORAGE_LEVELS)
    assert [(level.useMemory, level.useDisk) for level in storage_levels] == [
        (True, True),
        (False, True),
    ]

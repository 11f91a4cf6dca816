"""Streaming tests that run queries repeatedly on a growing topic, replaying batches between runs."""

import os
import random
from itertools import batched

import pytest
from pyspark.sql import DataFrameWriter

from feedlake.sources import changelog
from feedlake.sources.datasets import create_inline_table
from feedlake.sources.lake import read_lake, read_response_stream
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming import (
    alerts,
    baseline,
    ingest,
    monitoring,
    reports,
    status,
    windows,
)
from feedlake.streaming.sinks import StreamConfig
from tests.builders import (
    START_TIME,
    assert_rows,
    time_at,
    delete_last_commit,
    make_reading,
    readings,
    make_record,
    collect_rows,
    make_snapshot,
)


def run_stream_with_replay(feed, stream_config, start_query, *batches):
    """Run the stream after sending each batch, then replay it to simulate a crash before commit."""
    for batch in batches:
        feed.send(*batch)
        start_query(feed.stream()).awaitTermination()
        delete_last_commit(stream_config.checkpoint)
        start_query(feed.stream()).awaitTermination()


def make_snapshot_message(minutes, *records):
    return time_at(minutes=minutes), make_snapshot(*records)


def test_ingest_writes_each_late_or_duplicate_message_exactly_once(
    spark, feed, run, output
):
    run_stream_with_replay(
        feed,
        run,
        lambda stream: ingest.ingest_readings(stream, output, run),
        [
            make_snapshot_message(600, make_record("A"), make_record("B")),
            (START_TIME, b'"no answer"'),
        ],
        [
            make_snapshot_message(0, make_record("late")),
            make_snapshot_message(600, make_record("A")),
        ],
    )
    assert_rows(
        read_lake(spark, output).select("stationcode"), zip(["A", "A", "B", "late"])
    )


@pytest.mark.parametrize("job", [ingest.ingest_readings, windows.count_station_windows])
def test_rejects_new_checkpoint_for_existing_output(feed, run, output, job):
    feed.send(make_snapshot_message(0, make_record()))
    job(feed.stream(), output, run).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        job(feed.stream(), output, StreamConfig(f"{run.checkpoint}-new", every=None))


@pytest.mark.parametrize("job", [ingest.ingest_readings, ingest.ingest_top_level])
def test_ingest_uses_one_minute_watermark_delay(feed, run, output, job):
    for minute in (30, 0):
        feed.send(make_snapshot_message(minute, make_record()))
        query = job(feed.stream(), output, run)
        query.awaitTermination()
    assert query.lastProgress["eventTime"]["watermark"] == "2024-05-08T00:29:00.000Z"


def test_stream_with_trigger_interval_keeps_running(spark, feed, tmp_path, output):
    assert StreamConfig("anywhere").every == "1 minute"
    query = ingest.ingest_top_level(
        feed.stream(), output, StreamConfig(f"{tmp_path}/c", "100 milliseconds")
    )
    try:
        for sent_count in (1, 2):
            feed.send(make_snapshot_message(0, make_record()))
            query.processAllAvailable()
            assert spark.read.parquet(output).count() == sent_count
    finally:
        query.stop()


def test_response_files_are_ingested_whole_exactly_once_regardless_of_age(
    spark, tmp_path, run, output
):
    response_dir = tmp_path / "responses"
    response_dir.mkdir()

    def ingest_files():
        stream = read_response_stream(spark, str(response_dir))
        ingest.ingest_readings(stream, output, run, ["response_id"]).awaitTermination()

    micros = int(START_TIME.timestamp()) * 10**6 + 1
    (response_dir / f"response_7_{micros}.json").write_bytes(
        make_snapshot(make_record("A")).replace(b" ", b"\n")
    )
    (response_dir / "response_8.json").write_bytes(b"")
    (response_dir / "response_9.json.part").write_bytes(
        make_snapshot(make_record("unfinished"))
    )
    ingest_files()
    (response_dir / "restored.json").write_bytes(make_snapshot(make_record("B")))
    os.utime(response_dir / "restored.json", (0, time_at(days=-400).timestamp()))
    ingest_files()
    lake_df = spark.read.parquet(output).select(
        "response_id", "stationcode", "timestamp"
    )
    assert_rows(
        lake_df, [(7, "A", time_at(microseconds=1)), (None, "B", time_at(days=-400))]
    )


def test_payload_text_replaces_invalid_bytes(spark, feed, run, output):
    # The last payload is synthetic and deliberately contains invalid UTF-8.
    feed.send(
        *(
            (START_TIME, value)
            for value in (None, b"", " \\u00e9 é ".encode(), b"a\xffb")
        )
    )
    ingest.archive_payloads(feed.stream(), output, run).awaitTermination()
    payloads_df = spark.read.parquet(output).select("payload")
    assert_rows(payloads_df, zip([None, "", " \\u00e9 é ", "a\ufffdb"]))


def test_progress_tracking_resumes_after_restart(spark, feed, run):
    run_stream_with_replay(
        feed,
        run,
        lambda stream: monitoring.track_progress(stream, "live_progress", run),
        [(time_at(hours=1), b"abc"), (START_TIME, None)],
        [(START_TIME, "é".encode())],
    )
    assert_rows(
        spark.sql("SELECT * FROM live_progress"), [(0, 3, 5, 0, 2, time_at(hours=1))]
    )


def test_preview_prints_latest_readings(feed, run, capsys):
    feed.send(
        make_snapshot_message(0, make_record("oldest")),
        make_snapshot_message(2, make_record("newest")),
        make_snapshot_message(1, make_record("middle")),
    )
    monitoring.preview_readings(feed.stream(), run, rows=2).awaitTermination()
    stdout = capsys.readouterr().out
    assert "Batch 0" in stdout and "newest" in stdout and "middle" in stdout
    assert "oldest" not in stdout


def test_preview_prints_requested_number_of_rows(feed, run, capsys):
    feed.send(make_snapshot_message(0, *[make_record("shown")] * 1200))
    monitoring.preview_readings(feed.stream(), run, rows=1100).awaitTermination()
    assert capsys.readouterr().out.count("shown") == 1100


def test_quarantine_stores_raw_bytes_exactly_once(spark, feed, run, output):
    # The truncated payload is synthetic.
    run_stream_with_replay(
        feed,
        run,
        lambda stream: monitoring.quarantine_messages(stream, output, run),
        [make_snapshot_message(0, make_record(), None), (START_TIME, b'{"cut')],
        [(START_TIME, None)],
    )
    validation_df = monitoring.read_validation_results(spark, output)
    assert_rows(
        validation_df.select("msg_offset", "outcome", "status", "records", "value"),
        [
            (0, "accepted", "ok", 2, None),
            (1, "quarantined", "malformed", 0, b'{"cut'),
            (2, "quarantined", "no_value", 0, None),
        ],
    )


def test_late_message_updates_its_window(spark, feed, run, output):
    run_stream_with_replay(
        feed,
        run,
        lambda stream: windows.count_station_windows(stream, output, run),
        [
            make_snapshot_message(0, make_record(), None),
            make_snapshot_message(1, make_record()),
            make_snapshot_message(600, make_record()),
        ],
        [make_snapshot_message(0.99, make_record(), None)],
    )
    expected_counts = [("A", 0, 2), (None, 0, 2), ("A", 1, 1), ("A", 600, 1)]
    assert_rows(
        windows.read_station_windows(spark, output),
        [
            (code, time_at(minutes=start), time_at(minutes=start + 1), n)
            for code, start, n in expected_counts
        ],
    )


def test_changelog_compaction_bounds_file_count_and_is_idempotent(
    spark, output, monkeypatch
):
    monkeypatch.setattr(changelog, "TAIL_BATCHES", 5)
    log = changelog.Changelog(spark, output, ["key"], "time")
    rng = random.Random(1)
    schema, expected, recent_file_counts = (
        {"key": "INT", "time": "TIMESTAMP", "value": "INT"},
        {},
        {},
    )
    for batch_id in range(50):
        late_time = time_at(minutes=12 * rng.randint(0, batch_id))
        changes = {
            (1, time_at(minutes=12 * batch_id)): batch_id,
            (1, late_time): batch_id,
        }
        changes_df = create_inline_table(
            spark, [(*key, value) for key, value in changes.items()], schema
        )
        for _ in range(2 if batch_id in (10, 11) else 1):
            log.log(changes_df.coalesce(1), batch_id)
        expected |= changes
        if batch_id in (4, 49):
            current_hour = int(time_at(minutes=12 * batch_id).timestamp()) // 3600
            recent_file_counts[batch_id] = len(
                log.read(since_hour=current_hour).inputFiles()
            )
    assert_rows(log.read(), [(*key, value) for key, value in expected.items()])
    assert (
        recent_file_counts[49] == recent_file_counts[4]
        and len(log.read().inputFiles()) <= 5 + 10
    )


def test_interrupted_compaction_loses_no_data(spark, output, monkeypatch):
    def make_changes_df(*keys):
        return create_inline_table(
            spark,
            [(key, START_TIME) for key in keys],
            {"key": "INT", "time": "TIMESTAMP"},
        )

    def fail_after_partial_write(writer, path, *args, **kwargs):
        if not path.endswith("folded"):
            return original_write_parquet(writer, path, *args, **kwargs)
        original_write_parquet(
            writer._df.filter("key = 3").write, path, *args, **kwargs
        )
        raise ConnectionError

    monkeypatch.setattr(changelog, "TAIL_BATCHES", 1)
    original_write_parquet = DataFrameWriter.parquet
    log = changelog.Changelog(spark, output, ["key"], "time")
    log.log(make_changes_df(1, 2), 0)
    log.log(make_changes_df(3), 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", fail_after_partial_write)
        log.log(make_changes_df(4), 2)
    assert_rows(log.read(), collect_rows(make_changes_df(1, 2, 3)))
    log.log(make_changes_df(4), 2)
    log.log(make_changes_df(5), 3)
    assert_rows(log.read(), collect_rows(make_changes_df(1, 2, 3, 4, 5)))


def test_max_lateness_evicts_expired_state(spark, feed, run, output):
    for minute in (0, 600, 0):
        feed.send(make_snapshot_message(minute, make_record()))
        query = windows.count_station_windows(
            feed.stream(), output, run, max_lateness="1 hour"
        )
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert_rows(
        windows.read_station_windows(spark, output).select("readings"), [(1,), (1,)]
    )


def test_reading_falls_in_three_sliding_windows(spark, feed, run, output):
    run_stream_with_replay(
        feed,
        run,
        lambda stream: windows.track_commune_availability(stream, output, run),
        [
            make_snapshot_message(
                15, make_record("A", 6), make_record("B", -1), make_record(None, 3)
            )
        ],
        [make_snapshot_message(14.9, make_record("B", 0))],
    )
    expected_metrics = [
        (0, 1, 0.0, 1.0),
        (5, 2, 3.0, 0.5),
        (10, 2, 3.0, 0.5),
        (15, 1, 6.0, 0.0),
    ]
    assert_rows(
        windows.read_commune_availability(spark, output),
        [
            (None, time_at(minutes=start), time_at(minutes=start + 15), *metrics)
            for start, *metrics in expected_metrics
        ],
    )


def test_late_message_merges_two_coverage_sessions(spark, feed, run, output):
    def start_query(stream):
        return windows.track_coverage(stream, output, run)

    run_stream_with_replay(
        feed,
        run,
        start_query,
        [make_snapshot_message(minute, make_record()) for minute in (10, 70, 100.001)],
    )
    assert windows.read_coverage(spark, output).count() == 3
    run_stream_with_replay(
        feed,
        run,
        start_query,
        [make_snapshot_message(40, make_record(), make_record())],
    )
    assert_rows(
        windows.read_coverage(spark, output),
        [
            ("A", time_at(minutes=10), time_at(minutes=70), 4),
            ("A", time_at(minutes=100.001), time_at(minutes=100.001), 1),
        ],
    )


def test_report_is_written_only_in_first_batch_containing_it(spark, feed, run, output):
    first = make_record("A", None, duedate="x")
    second = make_record("A", 1, duedate="x")
    run_stream_with_replay(
        feed,
        run,
        lambda stream: reports.append_new_reports(stream, output, run),
        [make_snapshot_message(0, first, first, make_record("undated"))],
        [make_snapshot_message(100_000, first, second)],
        [make_snapshot_message(-100_000, first, second)],
    )
    assert_rows(
        spark.read.parquet(output), [("A", "x", None, None, 0), ("A", "x", 1, None, 1)]
    )


def test_late_message_does_not_overwrite_newer_status(spark, feed, run, output):
    history_df = readings(
        spark,
        make_reading("A", time_at(minutes=5), 1),
        make_reading("B", START_TIME, 2),
    )

    def start_query(stream):
        status.initialize_status_table(history_df, output)
        return status.upsert_status(stream, output, run)

    run_stream_with_replay(
        feed,
        run,
        start_query,
        [
            make_snapshot_message(
                9, make_record("B", None), make_record("C", 3), make_record(None)
            )
        ],
        [
            make_snapshot_message(1, make_record("A", 8), make_record("B", 8)),
            make_snapshot_message(9, make_record("C", 4)),
        ],
    )
    assert_rows(
        VersionedTable(spark, output).read(),
        [
            ("A", time_at(minutes=5), 1, 5, 20),
            ("B", time_at(minutes=9), None, None, None),
            ("C", time_at(minutes=9), 4, None, None),
        ],
    )


def test_message_arriving_days_late_retracts_alert(spark, feed, run, output):
    def start_query(stream):
        return alerts.raise_stockout_alerts(stream, output, run)

    run_stream_with_replay(feed, run, start_query, [(START_TIME, None)])
    run_stream_with_replay(
        feed,
        run,
        start_query,
        [
            make_snapshot_message(0, make_record("A", 2)),
            make_snapshot_message(9000, make_record("A", 0)),
        ],
    )
    assert_rows(
        alerts.read_alerts(spark, output),
        [("A", time_at(minutes=9000), "emptied", 0, 2)],
    )
    run_stream_with_replay(
        feed, run, start_query, [make_snapshot_message(4000, make_record("A", 0))]
    )
    assert_rows(
        alerts.read_alerts(spark, output),
        [("A", time_at(minutes=4000), "emptied", 0, 2)],
    )


def test_in_order_readings_skip_changelog_read(spark, feed, run, output, monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr(changelog.Changelog, "read")
        for minute, bikes in enumerate([0, 0, 3]):
            feed.send(make_snapshot_message(minute, make_record("A", bikes)))
            alerts.raise_stockout_alerts(feed.stream(), output, run).awaitTermination()
    current_alerts = sorted(
        collect_rows(alerts.read_alerts(spark, output), "timestamp", "alert")
    )
    assert current_alerts == [(START_TIME, "emptied"), (time_at(minutes=2), "refilled")]


def test_alerts_are_independent_of_arrival_order(spark, feed, run, output, monkeypatch):
    monkeypatch.setattr(changelog, "TAIL_BATCHES", 2)
    rng = random.Random(1)
    events = [
        (rng.choice("ABC"), 200 * rng.randrange(30), rng.choice([0, 0, 0, 1, 4]))
        for _ in range(120)
    ]
    events.sort(key=lambda event: event[1] + rng.randrange(2500))
    for batch in batched(events, 24):
        feed.send(
            *(
                make_snapshot_message(minute, make_record(code, bikes))
                for code, minute, bikes in batch
            )
        )
        alerts.raise_stockout_alerts(feed.stream(), output, run).awaitTermination()
    max_bikes = {(code, minute): bikes for code, minute, bikes in sorted(events)}
    expected, previous_bikes = [], {}
    for (code, minute), bikes in max_bikes.items():
        if (bikes == 0) != (previous_bikes.get(code) == 0):
            alert = "refilled" if bikes else "emptied"
            expected.append(
                (code, time_at(minutes=minute), alert, bikes, previous_bikes.get(code))
            )
        previous_bikes[code] = bikes
    assert_rows(alerts.read_alerts(spark, output), expected)


def test_streaming_readings_are_joined_to_hourly_baseline(spark, feed, run, output):
    history = [
        make_reading("A", time_at(days=-1), 2),
        make_reading("A", time_at(days=-2), 5),
        make_reading("A", START_TIME, -1),
    ]
    baseline_df = baseline.usual_bikes(readings(spark, *history))
    run_stream_with_replay(
        feed,
        run,
        lambda stream: baseline.compare_with_baseline(stream, baseline_df, output, run),
        [make_snapshot_message(59, None, make_record("A", 4), make_record("new", 1))],
        [make_snapshot_message(60, make_record("A", 4))],
    )
    comparisons_df = baseline.read_comparisons(spark, output)
    assert_rows(
        comparisons_df.select("msg_offset", "record_no", "usual_bikes", "difference"),
        [(0, 2, 3.5, 0.5), (0, 3, None, None), (1, 1, None, None)],
    )

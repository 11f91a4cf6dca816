import json

import pytest
from pyspark.sql.functions import col, lit, when

from feedlake.operators.snapshots import flatten_snapshots
from feedlake.plans.feed import audits, publishing, queries
from feedlake.schemas import API_RESPONSE_SCHEMA, MESSAGE_SCHEMA, READING_SCHEMA
from feedlake.sources import lake
from feedlake.sources.datasets import create_inline_table, read_dataset
from feedlake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from feedlake.streaming.queries import feed_shallow_to_lake
from feedlake.streaming.sinks import for_each_batch
from tests.builders import (
    START_TIME,
    assert_rows,
    time_at,
    make_messages_df,
    make_record,
    collect_rows,
    make_snapshot,
)


def create_responses_df(spark, *bodies):
    return create_inline_table(
        spark,
        [(n, START_TIME, body) for n, body in enumerate(bodies)],
        API_RESPONSE_SCHEMA,
    )


def parse_json_or_none(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def test_publish_skips_empty_responses_and_quarantines_malformed_ones(spark, tmp_path):
    empty_bodies = [
        "{}",
        " {\n} ",
        "[]",
        "[ ]",
        "null",
        '""',
        "false",
        "0",
        "-0.00e5",
        " 0.0\n",
    ]
    # Synthetic response bodies, deliberately malformed.
    malformed_bodies = [
        "",
        "<html>",
        '{"results": [',
        "{} {}",
        "00",
        '1,"end of text"] <html>',
    ]
    topic = FolderTopic(str(tmp_path / "topic"))
    publishing.publish_responses(
        create_responses_df(spark, *empty_bodies, *malformed_bodies),
        topic,
        f"{tmp_path}/rejects",
    )
    assert topic.read(spark).isEmpty()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejects").select("body"), zip(malformed_bodies)
    )


def test_non_empty_json_responses_are_published_unchanged(spark):
    cases = [
        ('\n{"results": [null, {"é": 1}, 3]}', "object", 3),
        ('{"results": []}', "object", 0),
        ('{"results": "[1]"}', "object", None),
        ('[{"results": [1]}]', "array", None),
        ('" "', "string", None),
        ("0.01", "number", None),
        ("true", "boolean", None),
    ]
    published_df = publishing.responses_to_messages(
        create_responses_df(spark, *(row[0] for row in cases), None)
    )
    assert collect_rows(
        published_df.selectExpr("string(value)", "json_type", "records")
    ) == [
        *cases,
        (publishing.FAILED_POLL_PAYLOAD, "string", None),
    ]


def test_published_sample_responses_match_python_truthiness(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    responses = collect_rows(
        read_dataset(spark, data_dir, "api_responses"), "response_id", "body"
    )
    bodies = {
        key: publishing.FAILED_POLL_PAYLOAD if body is None else body
        for key, body in responses
    }
    published_df = queries.publish_api_responses(spark, data_dir).select(
        "response_id", "value"
    )
    assert_rows(
        published_df,
        [
            (key, body.encode())
            for key, body in bodies.items()
            if parse_json_or_none(body)
        ],
    )


def test_top_level_fields_of_sample_messages_match_python_parser(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    messages_df = read_dataset(spark, data_dir, "feed_messages")
    joined_df = feed_shallow_to_lake(spark, data_dir).join(
        messages_df, ["msg_partition", "msg_offset"]
    )
    assert joined_df.count() == messages_df.count()
    for value, total_count, results in collect_rows(
        joined_df, "value", "total_count", "results"
    ):
        document = parse_json_or_none(value)
        fields = document if isinstance(document, dict) else {}
        assert parse_json_or_none(results) == fields.get("results")
        assert str(total_count) == str(fields.get("total_count"))


def test_sample_readings_round_trip_through_messages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    readings_df = read_dataset(spark, data_dir, "station_readings")
    replayed_df = flatten_snapshots(queries.readings_to_messages(spark, data_dir))
    assert_rows(replayed_df, collect_rows(readings_df, *READING_SCHEMA))


def test_folder_topic_assigns_unique_contiguous_offsets_across_publishes(spark, output):
    topic = FolderTopic(output)
    for _ in range(2):
        topic.publish(
            make_messages_df(spark, *[b"1"] * 20).select("timestamp", "value")
        )
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count() == 40
    )
    assert audits.find_offset_gaps(topic.read(spark)).isEmpty()


def test_open_topic_parses_paths_and_kafka_uris():
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    servers = "one.example:9092,two.example:9092"
    topic = open_topic(f"kafka://{servers}/bikes?minPartitions=64")
    assert topic == KafkaTopic(servers, "bikes", {"minPartitions": "64"})
    expected_options = {
        "subscribe": "bikes",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert (
        topic.reader_options().items()
        >= {**expected_options, "minPartitions": "64"}.items()
    )
    with pytest.raises(ValueError):
        open_topic("kafka://one.example:9092")


def test_kafka_records_are_unkeyed_and_preserve_message_timestamp(spark):
    sent_df = to_kafka(make_messages_df(spark, b"payload"))
    assert sent_df.columns == ["value", "headers"]
    broker_metadata = {
        "partition": lit(2),
        "offset": lit(9),
        "timestamp": lit(time_at(days=1)),
    }
    received_df = sent_df.withColumns(broker_metadata)
    assert collect_rows(from_kafka(received_df)) == [(2, 9, START_TIME, b"payload")]
    no_headers_df = received_df.withColumn("headers", when(lit(False), col("headers")))
    assert collect_rows(from_kafka(no_headers_df)) == [
        (2, 9, time_at(days=1), b"payload")
    ]


def test_finds_offset_gaps_within_and_across_slices(spark):
    offsets = [(0, 5), (0, 6), (0, 9), (0, 8191), (0, 8192), (0, 2**40), (1, 7)]
    rows = [(*position, time_at(seconds=n), None) for n, position in enumerate(offsets)]
    assert_rows(
        audits.find_offset_gaps(create_inline_table(spark, rows, MESSAGE_SCHEMA)),
        [
            (0, 7, 8, 2, time_at(seconds=1), time_at(seconds=2)),
            (0, 10, 8190, 8181, time_at(seconds=2), time_at(seconds=3)),
            (0, 8193, 2**40 - 1, 2**40 - 8193, time_at(seconds=4), time_at(seconds=5)),
        ],
    )


def test_messages_are_late_only_beyond_allowed_lateness(spark):
    arrivals = [(0, 1, 100), (0, 2, 40), (0, 3, 39.5), (0, 50_000, 10), (1, 9, 0)]
    rows = [
        (partition, offset, time_at(seconds=s), None)
        for partition, offset, s in arrivals
    ]
    assert_rows(
        audits.find_late_messages(create_inline_table(spark, rows, MESSAGE_SCHEMA)),
        [
            (0, 3, time_at(seconds=39.5), time_at(seconds=100), 60.5),
            (0, 50_000, time_at(seconds=10), time_at(seconds=100), 90.0),
        ],
    )


def test_finds_resent_messages_by_timestamp_and_payload(spark):
    messages = [(1, 4, 0, b"a"), (0, 9, 0, b"a"), (0, 8, 1, b"a"), (0, 7, 0, b"b")]
    messages += [
        (2, offset, 0, value) for offset, value in enumerate([None, None, b"", b""])
    ]
    rows = [
        (partition, offset, time_at(seconds=s), value)
        for partition, offset, s, value in messages
    ]
    resent_df = audits.find_resent_messages(
        create_inline_table(spark, rows, MESSAGE_SCHEMA)
    )
    assert_rows(resent_df.drop("payload_sha256"), [(0, 9, START_TIME, 2)])


def test_poll_health_classifies_outcomes(spark):
    # The malformed bodies are synthetic test data.
    bodies = [
        None,
        "<html>",
        '{"error_code": "Cut"',
        " {} ",
        '{"error_code": "Busy"}',
        "[1]",
    ]
    bodies += ['{"results": [{}]}', '{"results": [{}], "error_code": "Partial"}']
    assert_rows(
        audits.summarize_poll_health(create_responses_df(spark, *bodies)).drop(
            "window_start"
        ),
        [
            ("no_connection", None, 1, 0.125),
            ("not_json", None, 2, 0.25),
            ("empty", None, 1, 0.125),
            ("no_records", "Busy", 1, 0.125),
            ("no_records", None, 1, 0.125),
            ("records", None, 2, 0.25),
        ],
    )


def test_schema_drift_infers_json_types_from_literals(spark):
    values = [None, True, 7, 10**20, 7.0, 1e30, "7", [7], {"inner": 7}]
    records = [{"capacity": value} for value in values]
    messages_df = make_messages_df(
        spark,
        make_snapshot(*records, None, 5, {"Name": "x"}),
        make_snapshot(make_record())[:-1],
    )
    assert_rows(
        audits.detect_schema_drift(messages_df).select(
            "field", "json_type", "declared", "records"
        ),
        [
            *(
                ("capacity", json_type, True, 1)
                for json_type in ("null", "boolean", "string")
            ),
            *(("capacity", json_type, True, 1) for json_type in ("array", "object")),
            *(("capacity", json_type, True, 2) for json_type in ("integer", "decimal")),
            ("Name", "string", False, 1),
        ],
    )


def test_schema_drift_handles_duplicate_keys_and_arbitrarily_large_numbers(spark):
    records = [
        '{"a": 1, "a": 2, "a": "x"}',
        f'{{"a": -{"9" * 40}}}',
        '{"a": 1000000000000000000.0}',
        '{"a": 1E+400}',
        json.dumps('{"in a string": 1}'),
    ]
    messages_df = make_messages_df(
        spark, f'{{"results": [{",".join(records)}]}}'.encode()
    )
    assert_rows(
        audits.detect_schema_drift(messages_df).select("field", "json_type", "records"),
        [("a", "integer", 2), ("a", "decimal", 2), ("a", "string", 1)],
    )


def test_backlog_is_processed_in_bounded_micro_batches(feed, run, monkeypatch):
    assert (
        "maxOffsetsPerTrigger"
        in KafkaTopic("broker.example:9092", "t").stream_options()
    )
    monkeypatch.setattr(lake, "BYTES_PER_BATCH", 1)
    for _ in range(3):
        feed.send((START_TIME, None))
    batch_sizes = []
    query = for_each_batch(
        feed.stream(), lambda batch_df, _: batch_sizes.append(batch_df.count()), run
    )
    query.awaitTermination()
    assert batch_sizes == [1, 1, 1]

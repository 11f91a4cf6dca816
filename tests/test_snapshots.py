import json
import random

from pyspark.sql.functions import col

from feedlake.operators.snapshots import (
    encode_snapshots,
    flatten_snapshots,
    parse_top_level,
)
from feedlake.schemas import READING_SCHEMA
from feedlake.sources.datasets import read_dataset
from feedlake.streaming.monitoring import validate_messages
from tests.builders import (
    START_TIME,
    assert_rows,
    time_at,
    make_messages_df,
    get_physical_plan,
    make_reading,
    readings,
    make_record,
    collect_rows,
    make_snapshot,
)

VALID_PAYLOAD = make_snapshot(make_record())

# Synthetic, deliberately corrupted payloads and their expected validation statuses.
INVALID_PAYLOADS = [
    (None, "no_value"),
    (b"", "no_value"),
    (b"  ", "malformed"),
    (VALID_PAYLOAD[:-1], "malformed"),
    (VALID_PAYLOAD + b" and more", "malformed"),
    (VALID_PAYLOAD + VALID_PAYLOAD, "malformed"),
    (VALID_PAYLOAD + b"," + VALID_PAYLOAD, "malformed"),
    (VALID_PAYLOAD + b"]}", "malformed"),
    (VALID_PAYLOAD + b'],"closed":true} junk', "malformed"),
    (VALID_PAYLOAD + b'],"more":[1', "malformed"),
    (b'1,"end of text"] <html>', "malformed"),
    (VALID_PAYLOAD.replace(b'"', b"'"), "malformed"),
    (VALID_PAYLOAD.replace(b"5", b"05"), "malformed"),
    (VALID_PAYLOAD.replace(b"5", b"NaN"), "malformed"),
    (VALID_PAYLOAD.replace(b'"A"', b'"\xff"'), "malformed"),
    (b'"no answer"', "not_object"),
    (b"null", "not_object"),
    (b"[" + VALID_PAYLOAD + b"]", "not_object"),
    (b'\n {"error": 503}', "no_results"),
    (b'{"results": null}', "no_results"),
    (b'{"results": {"stationcode": "A"}}', "no_results"),
    (b'{"results": "[{}]"}', "no_results"),
    (VALID_PAYLOAD.replace(b"results", b"Results"), "no_results"),
    (b'{"results": [ ]}', "empty_results"),
]


def test_flattens_records_into_readings(spark):
    full_record = make_record(
        "007",
        4,
        name=" Gare é ",
        is_installed="OUI",
        capacity=9,
        numdocksavailable=5,
        mechanical=3,
        ebike=1,
        is_renting="oui",
        is_returning="NON",
        duedate="soon",
        coordonnees_geo={"lat": 48.5, "lon": 2},
        nom_arrondissement_communes="Town",
        code_insee_commune="01",
        undeclared={"results": []},
    )
    flattened_df = flatten_snapshots(
        make_messages_df(spark, make_snapshot(full_record, full_record, total_count=70))
    )
    assert flattened_df.dtypes == [
        (name, data_type.lower()) for name, data_type in READING_SCHEMA.items()
    ]
    row = (70, "007", " Gare é ", "OUI", 9, 5, 4, 3, 1, "oui", "NON", "soon", 2.0, 48.5)
    assert_rows(flattened_df, [(*row, "Town", "01", START_TIME)] * 2)


def test_invalid_payloads_yield_no_readings_and_report_status(spark):
    messages_df = make_messages_df(spark, *(payload for payload, _ in INVALID_PAYLOADS))
    assert flatten_snapshots(messages_df).isEmpty()
    assert (
        collect_rows(validate_messages(messages_df), "value", "status")
        == INVALID_PAYLOADS
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_values = ["12", "n/a", "", 12.5, 12.0, 2**31, True, [1], {"a": 1}]
    records = [make_record(1275, bikes, capacity=8) for bikes in invalid_values]
    messages_df = make_messages_df(
        spark, make_snapshot(*records, make_record("B", -1), total_count="many")
    )
    flattened_df = flatten_snapshots(
        messages_df, ["total_count", "stationcode", "numbikesavailable", "capacity"]
    )
    assert_rows(
        flattened_df,
        [(None, "1275", None, 8)] * len(invalid_values) + [(None, "B", -1, None)],
    )


def test_non_object_elements_keep_their_positions(spark):
    messages_df = make_messages_df(
        spark,
        make_snapshot(
            None, make_record("A"), 7, [make_record("X")], "text", make_record("B")
        ),
    )
    flattened_df = flatten_snapshots(
        messages_df, ["record_no", "stationcode", "total_count"]
    )
    codes = [None, "A", None, None, None, "B"]
    assert_rows(
        flattened_df,
        [(record_no, code, 3) for record_no, code in enumerate(codes, start=1)],
    )
    assert collect_rows(validate_messages(messages_df), "status", "records") == [
        ("ok", 6)
    ]


def test_double_encoded_record_is_not_parsed(spark):
    messages_df = make_messages_df(
        spark, make_snapshot(json.dumps(make_record("X")), make_record('A": "\\'))
    )
    assert collect_rows(flatten_snapshots(messages_df, ["stationcode"])) == [
        (None,),
        ('A": "\\',),
    ]


def test_numbers_read_as_strings_preserve_original_formatting(spark):
    numbers = ["12.50", "1e3", "-0", "1E400", "0.12345678901234567890123", "9" * 40]
    records_json = ",".join(
        f'{{"name":{n},"capacity":{n},"x":"\\": 1.0,"}}' for n in numbers
    )
    # The second payload exercises the non-object element path; the third is deliberately malformed.
    arrays = (records_json, f"{records_json},7.0", "01.5")
    payloads = [f'{{"total_count":1.50,"results":[{items}]}}' for items in arrays]
    messages_df = make_messages_df(
        spark,
        *(payload.replace('"name":', '"name" :\n ').encode() for payload in payloads),
    )
    assert collect_rows(flatten_snapshots(messages_df, ["name"])) == list(
        zip([*numbers, *numbers, None])
    )
    assert collect_rows(parse_top_level(messages_df), "total_count", "bikes") == [
        ("1.50", records_json),
        ("1.50", f"{records_json},7.0"),
        (None, None),
    ]


def test_flattening_handles_missing_and_invalid_coordinates(spark):
    locations = [{"lon": 1.5}, {"lon": "east", "lat": 2.5}, None, "here", [1, 2]]
    messages_df = make_messages_df(
        spark,
        make_snapshot(
            *(make_record(coordonnees_geo=location) for location in locations)
        ),
    )
    flattened_df = flatten_snapshots(
        messages_df, ["longitude", "latitude", "stationcode"]
    )
    assert (
        collect_rows(flattened_df)
        == [(1.5, None, "A"), (None, 2.5, "A")] + [(None, None, "A")] * 3
    )


def expected_flattened_rows(payload):
    """Return the expected rows for a payload, using Python's JSON parser as the reference."""

    def get_field(parent, name, *allowed_types):
        value = parent.get(name) if isinstance(parent, dict) else None
        return value if type(value) in allowed_types else None

    try:
        document = json.loads(payload)
    except ValueError:
        return []
    return [
        (
            record_no,
            get_field(document, "total_count", int),
            get_field(element, "capacity", int),
            get_field(get_field(element, "coordonnees_geo", dict), "lat", int, float),
            get_field(element, "ebike", int),
        )
        for record_no, element in enumerate(
            get_field(document, "results", list) or [], start=1
        )
    ]


def test_flattening_fuzzed_payloads_matches_strict_parser(spark):
    # All payloads are synthetic, and most are then deliberately corrupted.
    rng = random.Random(8)
    fuzz_values = [
        None,
        1,
        2.5,
        "",
        "x",
        True,
        [],
        [1, {"ebike": 9}],
        {},
        {"results": [{}], "lat": 4},
    ]

    def fuzz_value(value):
        return value if rng.random() < 0.8 else rng.choice(fuzz_values)

    def fuzz_object(**fields):
        return fuzz_value(
            {
                name: fuzz_value(fields[name])
                for name in rng.sample([*fields], len(fields))
            }
        )

    payloads = []
    for _ in range(20_000):
        location = fuzz_object(lon=1.5, lat=2.5)
        records = [
            fuzz_object(capacity=7, coordonnees_geo=location, ebike=3, new="a")
            for _ in range(3)
        ]
        text = json.dumps(fuzz_object(total_count=5, results=records))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[],:"\\ 0-'])
                + text[pos + rng.randrange(2) :]
            )
        payloads.append(text.encode())
    columns = [
        "msg_offset",
        "record_no",
        "total_count",
        "capacity",
        "latitude",
        "ebike",
    ]
    assert_rows(
        flatten_snapshots(make_messages_df(spark, *payloads), columns),
        [
            (n, *row)
            for n, payload in enumerate(payloads)
            for row in expected_flattened_rows(payload)
        ],
    )


def test_flattening_prunes_unused_fields_and_does_not_shuffle(spark, data_root):
    messages_df = read_dataset(spark, f"{data_root}/sf0.001", "feed_messages")
    flattened_df = flatten_snapshots(
        messages_df, ["stationcode", "total_count"]
    ).filter("stationcode = 'A'")
    plan = get_physical_plan(flattened_df)
    assert "Exchange" not in plan and "Python" not in plan
    assert "capacity" not in plan
    assert plan.count('{"items_') == 1


def test_top_level_parse_keeps_results_as_json_text(spark):
    messages_df = make_messages_df(
        spark,
        b'{"total_count": 12, "results": [{"new": 1.0}, null]}',
        b'{"total_count": "n/a", "results": "a \\"b\\""}',
        b'{"results": [{"results": "x"}]}',
        b'{"total_count": 0, "results": null}',
        b'{"total_count": 0, "results": []}',
        b'{"total_count": 1, "results": [',
        b"[1]",
        None,
    )
    assert collect_rows(
        parse_top_level(messages_df), "total_count", "results", "has_results", "bikes"
    ) == [
        ("12", '[{"new":1.0},null]', True, '{"new":1.0},null'),
        ("n/a", '"a \\"b\\""', True, 'a \\"b\\"'),
        (None, '[{"results":"x"}]', True, '{"results":"x"}'),
        ("0", None, False, None),
        ("0", "[]", True, ""),
        *[(None, None, False, None)] * 3,
    ]


def test_encode_and_flatten_round_trip(spark):
    null_reading = {"source_file": "f", "timestamp": time_at(seconds=1.5)}
    edge_case_reading = make_reading(
        '"\\\n\U0001f6b2', total_count=None, latitude=None, bikes=-1
    )
    readings_df = readings(
        spark,
        make_reading(),
        make_reading(),
        make_reading("B"),
        edge_case_reading,
        null_reading,
        null_reading,
    )
    encoded_df = encode_snapshots(readings_df, ["source_file", "timestamp"])
    assert sorted(collect_rows(encoded_df, "records")) == [(1,), (2,), (3,)]
    assert_rows(
        flatten_snapshots(encoded_df), collect_rows(readings_df, *READING_SCHEMA)
    )


def test_encoding_uses_one_scan_and_one_shuffle(spark, data_root):
    readings_df = read_dataset(spark, f"{data_root}/sf0.001", "station_readings")
    plan = get_physical_plan(
        encode_snapshots(readings_df, ["source_file", "timestamp"])
    )
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == 1


def test_max_records_paginates_snapshot_without_data_loss(spark):
    large_snapshot = [make_reading(total_count=None)] * 1000
    readings_df = readings(spark, *large_snapshot, *[make_reading()] * 100).coalesce(1)
    encoded_df = encode_snapshots(readings_df, ["timestamp"], max_records=100)
    assert_rows(
        encoded_df.select("page", "records"),
        [(page, 100) for page in [1, *range(1, 11)]],
    )
    assert_rows(
        flatten_snapshots(encoded_df), collect_rows(readings_df, *READING_SCHEMA)
    )


def test_encoding_includes_null_fields(spark):
    readings_df = readings(spark, {"timestamp": START_TIME})
    document = json.loads(
        encode_snapshots(readings_df, ["timestamp"]).select(col("value")).first()[0]
    )
    (record,) = document["results"]
    assert document["total_count"] is None
    assert record.pop("coordonnees_geo") == {"lon": None, "lat": None}
    assert list(record.values()) == [None] * 13

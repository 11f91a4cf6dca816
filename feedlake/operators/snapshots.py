"""Conversion between snapshot messages and flat readings, for streaming and batch DataFrames.

A snapshot is ``{"total_count": n, "results": [record, ...]}``, with one record per station.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    get_json_object,
    length,
    lit,
    posexplode,
    struct,
    substring,
    to_json,
    when,
    zip_with,
)

from feedlake.functions.json_text import (
    is_json,
    let,
    json_skeleton,
    parse_json_if_valid,
    parse_json_lenient,
    quote_numbers,
    unescape_numbers,
    escape_numbers,
    decode_utf8,
)
from feedlake.operators.series import add_row_numbers
from feedlake.schemas import READING_SCHEMA, STATION_RECORD_SCHEMA, to_struct_ddl

_NESTED_PATHS = {"longitude": "coordonnees_geo.lon", "latitude": "coordonnees_geo.lat"}

# Maps each reading column to its field path in the station record.
_RECORD_PATHS = {
    name: name for name in READING_SCHEMA if name in STATION_RECORD_SCHEMA
} | _NESTED_PATHS


def parse_snapshot(
    value: Column, fields: Sequence[str] = tuple(STATION_RECORD_SCHEMA)
) -> Column:
    """Parse a payload into ``total_count`` and ``results``, keeping only the given record fields.

    ``results`` is null unless the payload is a JSON object with a ``results`` array. A field of the
    wrong type is null, as are all fields of a non-object element. Such an element makes parsing
    fail for the whole array, so these rare payloads fall back to record-by-record parsing.
    """
    record_ddl = to_struct_ddl({name: STATION_RECORD_SCHEMA[name] for name in fields})

    def parse(text: Column) -> Column:
        parsed = parse_json_if_valid(
            text, f"total_count INT, results ARRAY<{record_ddl}>"
        )
        fallback = when(is_json(text), _parse_by_record(text, record_ddl))
        return let(
            parsed,
            lambda root: when(root["results"].isNotNull(), root).otherwise(fallback),
        )

    string_fields = [name for name in fields if STATION_RECORD_SCHEMA[name] == "STRING"]
    return let(quote_numbers(decode_utf8(value), string_fields), parse)


def flatten_snapshots(
    messages_df: DataFrame, columns: Sequence[str] = tuple(READING_SCHEMA)
) -> DataFrame:
    """Explode each message's ``results`` into one row per element, without a shuffle.

    ``columns`` may include reading columns, columns of ``messages_df``, and ``record_no``, the
    element's 1-based position. The parser skips record fields that are not requested.
    """
    paths = {name: _RECORD_PATHS[name] for name in columns if name in _RECORD_PATHS}
    fields = list(dict.fromkeys(path.partition(".")[0] for path in paths.values()))
    parsed_df = messages_df.withColumn(
        "snapshot", parse_snapshot(col("value"), fields or ["stationcode"])
    )
    records_df = parsed_df.select(
        "*", posexplode("snapshot.results").alias("position", "record")
    )
    source_exprs = {"total_count": "snapshot.total_count", "record_no": "position + 1"}
    source_exprs |= {name: f"record.{path}" for name, path in paths.items()}
    return records_df.selectExpr(
        *(f"{source_exprs.get(name, name)} AS {name}" for name in columns)
    )


def parse_top_level(messages_df: DataFrame) -> DataFrame:
    """Parse each message's top-level fields, returning one row per message.

    Records are left as JSON text for consumers that apply their own schema. ``bikes`` is
    ``results`` without its brackets: the records as a comma-separated list.
    """
    text = col("text")
    root = parse_json_if_valid(text, "total_count STRING, results STRING")
    # The parser strips the quotes from a JSON string, whereas a wildcard path preserves them.
    quoted_results = get_json_object(concat(lit("["), text, lit("]")), "$[*].results")
    may_be_string = col("top.results").isNotNull() & text.rlike(r'"results"\s*:\s*"')
    results = when(may_be_string, quoted_results).otherwise(col("top.results"))
    escaped_df = messages_df.withColumn(
        "text", escape_numbers(decode_utf8(col("value")))
    )
    parsed_df = escaped_df.withColumn("top", root).select(
        "msg_partition",
        "msg_offset",
        "timestamp",
        unescape_numbers(col("top.total_count")).alias("total_count"),
        unescape_numbers(results).alias("results"),
    )
    return parsed_df.withColumns(
        {
            "has_results": col("results").isNotNull(),
            "bikes": substring("results", 2, length("results") - 2),
        }
    )


def encode_snapshots(
    readings_df: DataFrame, keys: Sequence[str], max_records: int | None = None
) -> DataFrame:
    """Serialize readings into one payload per ``keys`` and ``total_count``.

    This is the inverse of ``flatten_snapshots``. Null fields are included. Set ``max_records`` for
    topics with a message size limit. Each snapshot's records are then sorted and split into
    payloads of at most that many records, each with a 1-based ``page`` number.
    """
    coordinates = expr("struct(longitude AS lon, latitude AS lat) AS coordonnees_geo")
    record = struct(
        *(
            name if name in READING_SCHEMA else coordinates
            for name in STATION_RECORD_SCHEMA
        )
    )
    group_keys = [*keys, "total_count"]
    records_df = readings_df.select(*group_keys, record.alias("record"))
    if max_records:
        keyed_df = records_df.withColumn("snapshot", struct(*group_keys))
        numbered_df = add_row_numbers(keyed_df, ["snapshot"], "record", "number")
        records_df = numbered_df.withColumn("page", ceil(col("number") / max_records))
        group_keys.append("page")
    snapshots_df = records_df.groupBy(*group_keys).agg(
        count("*").alias("records"), collect_list("record").alias("results")
    )
    payload = to_json(struct("total_count", "results"), {"ignoreNullFields": "false"})
    return snapshots_df.select(
        *group_keys, "records", payload.cast("binary").alias("value")
    )


def _parse_by_record(text: Column, record_ddl: str) -> Column:
    def parse_object(item: Column, skeleton: Column) -> Column:
        return when(skeleton.startswith("{"), parse_json_lenient(item, record_ddl))

    skeletons = parse_json_lenient(json_skeleton(text), "results ARRAY<STRING>")[
        "results"
    ]
    return let(
        parse_json_lenient(text, "total_count INT, results ARRAY<STRING>"),
        lambda root: root.withField(
            "results", zip_with(root["results"], skeletons, parse_object)
        ),
    )

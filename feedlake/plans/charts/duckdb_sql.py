"""DuckDB SQL equivalents of the chart jobs, run against the same datasets."""

from feedlake.schemas import CHART_ENTRY_SCHEMA, CHART_FILE_SCHEMA

_NUMERIC_COLUMNS = [
    name
    for name, dtype in CHART_ENTRY_SCHEMA.items()
    if dtype in ("BIGINT", "INT", "FLOAT")
]
_STRING_COLUMNS = [
    name for name, dtype in CHART_ENTRY_SCHEMA.items() if dtype == "STRING"
]
_CORRELATION_COLUMNS = [
    "popularity",
    *(name for name, dtype in CHART_ENTRY_SCHEMA.items() if dtype == "FLOAT"),
]
_DISTINCT_SUBQUERY = "(SELECT DISTINCT * FROM chart_entries)"


def _try_cast_sql(position: int, dtype: str) -> str:
    cell = f"cells[{position}]"
    padded_date = f"if({cell} LIKE '0000%', NULL, left({cell} || '-01-01', 10))"
    pattern, value = {
        "STRING": ("(?s).*", cell),
        "INT": ("[+-]?[0-9]+", cell),
        "FLOAT": ("[0-9.eE+-]+|NaN", cell),
        "BOOLEAN": ("(?i)true|false", cell),
        "DATE": ("[0-9]{4}(-[0-9]{2}){0,2}", padded_date),
    }[dtype]
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN try_cast({value} AS {dtype}) END"


_CAST_EXPRESSIONS = {
    name: _try_cast_sql(pos, dtype)
    for pos, (name, dtype) in enumerate(CHART_FILE_SCHEMA.items(), start=1)
}

CSV_CELLS_SQL = r"""
SELECT file_name, line_no,
       [nullif(if(cell LIKE '"%', replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"'),
                  cell), '')
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS cells
FROM chart_lines
WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AND regexp_matches(line, '\S')
"""

TYPED_LINES_SQL = f"""
SELECT file_name AS source_file, {", ".join(f"{sql} AS {name}" for name, sql in _CAST_EXPRESSIONS.items())}
FROM ({CSV_CELLS_SQL})
"""

_INVALID_CELL_CHECKS = ", ".join(
    f"cells[{pos}] IS NOT NULL AND {sql} IS NULL"
    for pos, sql in enumerate(_CAST_EXPRESSIONS.values(), start=1)
)

LINE_VALIDATION_SQL = f"""
WITH checked AS (
    SELECT *, len(cells) AS width, list_position([{_INVALID_CELL_CHECKS}], true) AS unfit FROM ({CSV_CELLS_SQL})
)
SELECT file_name, line_no, width::INT AS cells,
       CASE WHEN checked.cells[2] = 'title' AND checked.cells[3] = 'rank' THEN 'header'
            WHEN width != 28 THEN 'cell_count' WHEN unfit IS NOT NULL THEN 'bad_cell'
            ELSE 'ok' END AS status,
       if(status = 'bad_cell', unfit, NULL) AS first_bad_cell
FROM checked
"""

MERGED_TRACKS_SQL = f"""
SELECT track_id, min(title) AS title, count(*) AS entries,
       sum(coalesce(streams, 0))::BIGINT AS total_streams, min(rank) AS best_rank,
       CASE count(source_file) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
                               ELSE 'updated' END AS change
FROM (SELECT * FROM chart_entries UNION ALL BY NAME {TYPED_LINES_SQL})
WHERE track_id IS NOT NULL AND rank IS NOT NULL GROUP BY track_id
"""

COLUMN_PROFILE_SQL = " UNION ALL BY NAME ".join(
    [
        f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(x) AS value_count,
                   avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_number,
                   max(x) AS max_number
            FROM (SELECT coalesce(nullif({name}::DOUBLE, 'NaN'), {fill_value}) AS x FROM chart_entries)"""
        for stage, fill_value in (("raw", "NULL"), ("filled", "0"))
        for name in _NUMERIC_COLUMNS
    ]
    + [f"""SELECT unnest(['raw', 'filled']) AS stage, '{name}' AS column_name,
                   count({name}) AS value_count, min({name}) AS min_text, max({name}) AS max_text
            FROM chart_entries""" for name in _STRING_COLUMNS]
)

TOTALS_SQL = f"""
SELECT count(*) AS row_count, (SELECT count(*) FROM {_DISTINCT_SUBQUERY}) AS distinct_rows,
       sum(af_danceability::DOUBLE) FILTER (NOT isnan(af_danceability)) AS danceability_sum
FROM chart_entries
"""

DISTINCT_ENTRIES_SQL = "SELECT DISTINCT * FROM chart_entries"

FREQUENT_TITLES_SQL = """
SELECT title FROM chart_entries GROUP BY title
HAVING 100 * count(*) > (SELECT count(*) FROM chart_entries)
"""

HIGH_ENERGY_SQL = (
    "SELECT * FROM chart_entries WHERE af_energy > 0.5 OR isnan(af_energy)"
)

LAST_ARTISTS_SQL = """
SELECT title, album, artist FROM chart_entries
ORDER BY artist DESC NULLS LAST, title NULLS LAST, album NULLS LAST LIMIT 20
"""

ENERGY_CLASS_SQL = """
CASE WHEN af_energy > 0.5 OR isnan(af_energy) THEN 'High Energy'
     WHEN af_loudness > 0.5 OR isnan(af_loudness) THEN 'Loud' ELSE 'Classical' END
"""

CLASS_BY_REGION_SQL = f"""
SELECT *, entries / sum(entries) OVER (PARTITION BY region, chart) AS entry_share
FROM (SELECT region, chart, {ENERGY_CLASS_SQL} AS energy_class, count(*) AS entries,
             sum(coalesce(streams, 0))::BIGINT AS total_streams
      FROM {_DISTINCT_SUBQUERY} GROUP BY ALL)
"""

TOP_TRACKS_SQL = f"""
WITH tracks AS (
    SELECT region, track_id, min(title) AS title, sum(streams)::BIGINT AS total_streams,
           count(*) AS entries
    FROM {_DISTINCT_SUBQUERY}
    WHERE region IS NOT NULL AND track_id IS NOT NULL AND streams IS NOT NULL GROUP BY ALL
)
SELECT region, (row_number() OVER (
           PARTITION BY region ORDER BY total_streams DESC, track_id))::INT AS place,
       track_id, title, total_streams, entries
FROM tracks QUALIFY place <= 10
"""

ARTIST_STREAMS_SQL = f"""
SELECT artist_name, count(*) AS entries, count(DISTINCT track_id) AS tracks,
       sum(coalesce(streams, 0))::BIGINT AS total_streams, min(rank) AS best_rank
FROM (SELECT *, unnest(list_distinct([trim(part, ' ') FOR part IN split(artist, ',')]))
             AS artist_name
      FROM {_DISTINCT_SUBQUERY})
WHERE artist_name != '' GROUP BY artist_name
"""

MARKET_REACH_SQL = """
SELECT market, count(DISTINCT track_id) AS tracks,
       tracks / (SELECT count(DISTINCT track_id) FROM chart_entries) AS reach
FROM (SELECT track_id, unnest(split(available_markets, '''')[2:-2]) AS market
      FROM chart_entries WHERE track_id IS NOT NULL)
WHERE regexp_full_match(market, '[A-Z]{2}') GROUP BY market
"""

FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pairs,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM chart_entries WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a in _CORRELATION_COLUMNS
    for b in _CORRELATION_COLUMNS
    if a < b
)

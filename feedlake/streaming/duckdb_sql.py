"""DuckDB SQL queries that compute the final results of the streaming jobs from the same datasets."""


def _integer_field_sql(json_column: str, field: str) -> str:
    value = f"json_extract({json_column}, '$.{field}')"
    is_integer = f"json_type({value}) IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast({value}::VARCHAR AS INT) END AS {field}"
    )


def _text_field_sql(field: str) -> str:
    return f"json_extract_string(record, '$.{field}') AS {field}"


def _coordinate_field_sql(key: str, alias: str) -> str:
    value = f"json_extract(record, '$.coordonnees_geo.{key}')"
    return f"try_cast({value}::VARCHAR AS DOUBLE) AS {alias}"


# Select list that extracts the reading columns from a ``document`` and one ``record`` within it.
READING_COLUMNS_SQL = f"""
{_integer_field_sql("document", "total_count")}, {_text_field_sql("stationcode")}, {_text_field_sql("name")},
{_text_field_sql("is_installed")}, {_integer_field_sql("record", "capacity")},
{_integer_field_sql("record", "numdocksavailable")}, {_integer_field_sql("record", "numbikesavailable")},
{_integer_field_sql("record", "mechanical")}, {_integer_field_sql("record", "ebike")},
{_text_field_sql("is_renting")}, {_text_field_sql("is_returning")}, {_text_field_sql("duedate")},
{_coordinate_field_sql("lon", "longitude")}, {_coordinate_field_sql("lat", "latitude")},
{_text_field_sql("nom_arrondissement_communes")}, {_text_field_sql("code_insee_commune")}, timestamp
"""

FEED_DOCUMENTS_SQL = """
SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS document
FROM feed_messages
"""

FEED_RECORDS_SQL = f"""
SELECT msg_partition, msg_offset, timestamp, document, unnest(records) AS record,
       generate_subscripts(records, 1)::INT AS record_no
FROM (SELECT *, json_extract(document, '$.results[*]') AS records FROM ({FEED_DOCUMENTS_SQL}))
"""

READINGS_WITH_LINEAGE_SQL = f"""
SELECT msg_partition, msg_offset, record_no, {READING_COLUMNS_SQL} FROM ({FEED_RECORDS_SQL})
"""

FEED_READINGS_SQL = f"SELECT {READING_COLUMNS_SQL} FROM ({FEED_RECORDS_SQL})"

_VALID_READINGS_SQL = f"""(
SELECT * FROM ({READINGS_WITH_LINEAGE_SQL}) WHERE stationcode IS NOT NULL AND numbikesavailable >= 0)"""

PAYLOAD_TEXT_SQL = (
    "SELECT msg_partition, msg_offset, decode(value) AS payload FROM feed_messages"
)

CONSUMER_PROGRESS_SQL = """
SELECT msg_partition, count(*) AS messages,
       sum(coalesce(octet_length(value), 0))::BIGINT AS payload_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(timestamp) AS latest_timestamp
FROM feed_messages GROUP BY msg_partition
"""

MESSAGE_VALIDATION_SQL = f"""
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) != 'OBJECT' THEN 'not_object'
            WHEN json_type(document, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
            WHEN json_array_length(document, '$.results') = 0 THEN 'empty_results'
            ELSE 'ok' END AS status,
       coalesce(json_array_length(document, '$.results'), 0)::INT AS records
FROM ({FEED_DOCUMENTS_SQL})
"""

STATION_WINDOWS_SQL = f"""
SELECT stationcode, to_timestamp(epoch_us(timestamp) // 60000000 * 60) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS readings
FROM ({FEED_READINGS_SQL}) GROUP BY ALL
"""

COMMUNE_WINDOWS_SQL = f"""
SELECT code_insee_commune, to_timestamp((slot - back) * 300) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS readings,
       avg(numbikesavailable) AS mean_bikes, avg((numbikesavailable = 0)::INT) AS empty_share
FROM (SELECT *, epoch_us(timestamp) // 300000000 AS slot, unnest([0, 1, 2]) AS back FROM {_VALID_READINGS_SQL})
GROUP BY ALL
"""

COVERAGE_SESSIONS_SQL = f"""
WITH moments AS (
    SELECT stationcode, timestamp, count(*) AS readings
    FROM ({FEED_READINGS_SQL}) WHERE stationcode IS NOT NULL GROUP BY ALL
), silences AS (
    SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (
        PARTITION BY stationcode ORDER BY timestamp)) AS silence
    FROM moments
), stretches AS (
    SELECT *, count(*) FILTER (silence > 1800000000) OVER (
        PARTITION BY stationcode ORDER BY timestamp) AS stretch
    FROM silences
)
SELECT stationcode, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       sum(readings)::BIGINT AS readings
FROM stretches GROUP BY stationcode, stretch
"""

DISTINCT_REPORTS_SQL = f"""
SELECT DISTINCT stationcode, duedate, numbikesavailable, numdocksavailable
FROM ({FEED_READINGS_SQL}) WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
"""

CURRENT_STATUS_SQL = f"""
SELECT stationcode, timestamp, numbikesavailable, numdocksavailable, capacity
FROM (SELECT * FROM station_readings UNION ALL BY NAME {FEED_READINGS_SQL})
WHERE stationcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stationcode ORDER BY timestamp DESC,
    numbikesavailable DESC NULLS LAST, numdocksavailable DESC NULLS LAST,
    capacity DESC NULLS LAST) = 1
"""

STOCKOUT_ALERTS_SQL = f"""
WITH levels AS (
    SELECT stationcode, timestamp, max(numbikesavailable) AS bikes FROM {_VALID_READINGS_SQL} GROUP BY ALL
)
SELECT stationcode, timestamp, if(bikes = 0, 'emptied', 'refilled') AS alert, bikes,
       lag(bikes) OVER (PARTITION BY stationcode ORDER BY timestamp) AS previous_bikes
FROM levels QUALIFY (bikes = 0) != (coalesce(previous_bikes, 1) = 0)
"""

BASELINE_COMPARISON_SQL = f"""
WITH usual AS (
    SELECT stationcode AS station, hour(timezone('UTC', timestamp)) AS hour_of_day,
           avg(numbikesavailable) AS usual_bikes
    FROM station_readings WHERE numbikesavailable >= 0 GROUP BY ALL
)
SELECT msg_partition, msg_offset, record_no, stationcode, timestamp, numbikesavailable,
       usual_bikes, numbikesavailable - usual_bikes AS difference
FROM {_VALID_READINGS_SQL}
LEFT JOIN usual ON station = stationcode AND hour_of_day = hour(timezone('UTC', timestamp))
"""

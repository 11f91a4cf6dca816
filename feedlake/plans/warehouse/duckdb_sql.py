"""DuckDB SQL equivalents of the warehouse jobs, run against the same datasets."""

from feedlake.plans.stations.duckdb_sql import REPORT_TIME_SQL, VALID_COORDINATES_SQL
from feedlake.streaming.duckdb_sql import FEED_READINGS_SQL

WIDENED_COLUMNS_SQL = """
total_count::BIGINT AS total_count, stationcode, name, is_installed, capacity::BIGINT AS capacity,
numdocksavailable::BIGINT AS numdocksavailable, numbikesavailable::BIGINT AS numbikesavailable,
mechanical::BIGINT AS mechanical, ebike::BIGINT AS ebike, is_renting, is_returning, duedate,
longitude, latitude, nom_arrondissement_communes, code_insee_commune, timestamp
"""

REPLICATED_READINGS_SQL = f"""
SELECT {WIDENED_COLUMNS_SQL}, DATE '2024-05-15' AS ingest_date FROM station_readings
"""

STAGED_READINGS_SQL = """
SELECT stationcode AS station_id, name AS station_name, capacity::BIGINT AS capacity,
       numdocksavailable::BIGINT AS number_of_available_docks,
       numbikesavailable::BIGINT AS number_of_available_bikes, mechanical::BIGINT AS mechanical,
       ebike::BIGINT AS electronic_bike, duedate AS due_date, is_renting, is_returning
FROM station_readings
"""

_STATS_COLUMNS_SQL = """
stationcode AS station_id, name AS station_name,
count(numdocksavailable) AS available_docks, count(numbikesavailable) AS available_bikes
"""

LAKE_STATION_STATS_SQL = (
    f"SELECT {_STATS_COLUMNS_SQL} FROM station_readings GROUP BY ALL"
)

FEED_STATION_STATS_SQL = (
    f"SELECT {_STATS_COLUMNS_SQL} FROM ({FEED_READINGS_SQL}) GROUP BY ALL"
)

MERGED_STATION_STATS_SQL = f"""
SELECT {_STATS_COLUMNS_SQL},
       CASE count(source_file) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged'
                               ELSE 'updated' END AS change
FROM (SELECT * FROM station_readings UNION ALL BY NAME {FEED_READINGS_SQL})
GROUP BY stationcode, name
"""

_DECODED_NOTIFICATIONS_SQL = """(
WITH texts AS (
    SELECT *, try(decode(from_base64(data))) AS text FROM object_notifications
), events AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS event FROM texts
), complete AS (
    SELECT *, CASE WHEN json_type(event, '$.bucket') = 'VARCHAR'
                    AND json_type(event, '$.name') = 'VARCHAR' THEN event END AS object
    FROM events
)
SELECT notification_id, publish_time, json_extract_string(object, '$.bucket') AS bucket,
       json_extract_string(object, '$.name') AS name, 'gs://' || bucket || '/' || name AS uri
FROM complete)"""

NOTIFIED_FILES_SQL = f"""
SELECT uri, count(DISTINCT notification_id) AS notifications, count(*) AS deliveries,
       min(publish_time) AS first_notified
FROM {_DECODED_NOTIFICATIONS_SQL} WHERE name LIKE '%.parquet' GROUP BY uri
"""

NOTIFICATION_MANIFEST_SQL = f"""
SELECT notification_id, deliveries, bucket, name, uri,
       CASE WHEN uri IS NULL THEN 'invalid'
            WHEN name NOT LIKE '%parquet%' THEN 'ignored'
            WHEN name NOT LIKE '%.parquet' THEN 'lookalike'
            WHEN row_number() OVER (PARTITION BY uri ORDER BY publish_time, notification_id) > 1
                THEN 'repeat'
            ELSE 'load' END AS verdict
FROM (SELECT *, count(*) AS deliveries FROM {_DECODED_NOTIFICATIONS_SQL} GROUP BY ALL)
"""

LOAD_RECONCILIATION_SQL = f"""
WITH files AS (SELECT source_file AS uri, count(*) AS held FROM station_readings GROUP BY 1)
SELECT uri, coalesce(held, 0) AS lake_rows, coalesce(a.notifications, 0) AS notifications,
       coalesce(a.deliveries, 0) AS deliveries, first_notified,
       CASE WHEN held IS NULL THEN 'no_rows' WHEN a.deliveries IS NULL THEN 'never_notified'
            WHEN a.deliveries > 1 THEN 'repeated' ELSE 'once' END AS status
FROM files FULL JOIN ({NOTIFIED_FILES_SQL}) AS a USING (uri)
"""

EXPIRY_STATES_SQL = """
SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_seconds(shift) AS as_of,
       shift < 0 AS table_exists,
       CASE WHEN shift < 0 THEN (SELECT count(*) FROM station_readings) END AS row_count
FROM (VALUES (-1), (0), (86400)) AS runs (shift)
"""

COMPACTED_READINGS_SQL = """
SELECT DISTINCT * EXCLUDE (source_file), timezone('UTC', timestamp)::DATE AS reading_date
FROM station_readings
"""

POLLING_GAPS_SQL = """
SELECT lag(timestamp) OVER (ORDER BY timestamp) AS gap_start, timestamp AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT timestamp FROM station_readings) QUALIFY gap_seconds > 60
"""

RULE_FAILURES_SQL = f"""
SELECT rule, checked, failed FROM (
    SELECT count(*) AS checked,
           count(*) FILTER (stationcode IS NULL) AS missing_station,
           count(*) FILTER (numdocksavailable IS NULL OR numbikesavailable IS NULL)
               AS missing_counts,
           count(*) FILTER (numdocksavailable < 0 OR numbikesavailable < 0) AS negative_counts,
           count(*) FILTER (numdocksavailable::BIGINT + numbikesavailable > capacity)
               AS over_capacity,
           count(*) FILTER (mechanical::BIGINT + ebike != numbikesavailable) AS bike_split,
           count(*) FILTER (coalesce(is_installed, '') NOT IN ('OUI', 'NON')
                            OR coalesce(is_renting, '') NOT IN ('OUI', 'NON')
                            OR coalesce(is_returning, '') NOT IN ('OUI', 'NON')) AS bad_flag,
           count(*) FILTER ({VALID_COORDINATES_SQL} IS NOT TRUE) AS bad_coordinates,
           count(*) FILTER ({REPORT_TIME_SQL} IS NULL) AS bad_duedate
    FROM station_readings
) UNPIVOT (failed FOR rule IN (missing_station, missing_counts, negative_counts, over_capacity,
                               bike_split, bad_flag, bad_coordinates, bad_duedate))
"""

ID_RANGE_PASSES_SQL = """
SELECT unnest(['default', 'default', 'disk_only', 'disk_only']) AS level,
       unnest([1, 2, 1, 2]) AS pass_no, count(id) AS id_count, min(id) AS min_id, max(id) AS max_id
FROM (SELECT row_number() OVER () - 1 AS id FROM station_readings)
"""

NOTIFICATION_DELAYS_SQL = f"""
WITH files AS (
    SELECT source_file, max(timestamp) AS newest,
           (epoch_us(min(first_notified)) - epoch_us(newest)) / 1e6 AS delay
    FROM station_readings LEFT JOIN ({NOTIFIED_FILES_SQL}) ON uri = source_file GROUP BY 1
)
SELECT timezone('UTC', newest)::DATE AS day, count(*) AS files,
       count(*) FILTER (delay > 300) AS delayed, count(*) - count(delay) AS unannounced,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM files GROUP BY 1
"""

NETWORK_COVERAGE_SQL = """
SELECT to_timestamp(epoch_us(timestamp) // 3600000000 * 3600) AS hour_start,
       count(DISTINCT stationcode) AS stations, max(total_count) AS network_size,
       if(network_size > 0, stations / network_size, NULL) AS coverage
FROM station_readings GROUP BY 1
"""

LOAD_AUDIT_SQL = f"""
SELECT source_file, sum(in_lake)::BIGINT AS lake_rows, sum(in_warehouse)::BIGINT AS warehouse_rows,
       sum(greatest(in_lake - in_warehouse, 0))::BIGINT AS missing_rows,
       sum(greatest(in_warehouse - in_lake, 0))::BIGINT AS surplus_rows,
       CASE WHEN warehouse_rows = 0 THEN 'not_loaded' WHEN lake_rows = 0 THEN 'orphan'
            WHEN missing_rows + surplus_rows = 0 THEN 'whole' WHEN surplus_rows = 0 THEN 'partial'
            WHEN missing_rows = 0 THEN 'surplus' ELSE 'altered' END AS status
FROM (SELECT source_file, {WIDENED_COLUMNS_SQL},
             count(*) - count(ingest_date) AS in_lake, count(ingest_date) AS in_warehouse
      FROM (FROM station_readings UNION ALL BY NAME FROM warehouse_readings) GROUP BY ALL)
GROUP BY source_file
"""

RESTORED_OBJECTS_SQL = f"""
SELECT 'readings' AS object_name, 'table' AS kind, 'ingest_date' AS partition_column,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS expires_at, count(*) AS row_count, true AS dropped
FROM station_readings
UNION ALL SELECT 'staging', 'view', NULL, NULL, count(*), NULL FROM station_readings
UNION ALL SELECT 'mart', 'table', NULL, NULL, count(*), false FROM ({LAKE_STATION_STATS_SQL})
"""

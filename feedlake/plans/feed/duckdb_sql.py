"""DuckDB SQL equivalents of the topic audits, run against the same datasets."""

from feedlake.schemas import STATION_RECORD_SCHEMA
from feedlake.streaming.duckdb_sql import FEED_RECORDS_SQL

OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER arrival + 1 AS first_missing,
       msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing,
       lag(timestamp) OVER arrival AS before_timestamp, timestamp AS after_timestamp
FROM feed_messages
WINDOW arrival AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
"""

LATE_MESSAGES_SQL = """
SELECT msg_partition, msg_offset, timestamp,
       max(timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       (epoch_us(newest_before) - epoch_us(timestamp)) / 1e6 AS late_seconds
FROM feed_messages QUALIFY late_seconds > 60
"""

SCHEMA_DRIFT_SQL = f"""
WITH fields AS (
    SELECT timestamp, record, unnest(json_keys(record)) AS field FROM ({FEED_RECORDS_SQL})
), typed AS (
    SELECT timestamp, field, json_type(record, '$."' || field || '"') AS kind FROM fields
)
SELECT field,
       CASE kind WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                 WHEN 'DOUBLE' THEN 'decimal' WHEN 'VARCHAR' THEN 'string'
                 ELSE lower(kind) END AS json_type,
       field IN {tuple(STATION_RECORD_SCHEMA)} AS declared, count(*) AS records,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM typed GROUP BY ALL
"""

RESENT_MESSAGES_SQL = """
SELECT msg_partition, msg_offset, timestamp, sha256(value) AS payload_sha256,
       count(*) OVER (PARTITION BY timestamp, value) AS copies
FROM feed_messages WHERE octet_length(value) > 0
QUALIFY copies > 1
    AND row_number() OVER (PARTITION BY timestamp, value ORDER BY msg_partition, msg_offset) = 1
"""

POLL_HEALTH_SQL = """
WITH answers AS (
    SELECT *, json(CASE WHEN json_valid(body) THEN body END) AS answer FROM api_responses
), outcomes AS (
    SELECT to_timestamp(epoch_us(fetched_at) // 300000000 * 300) AS window_start,
           CASE WHEN body IS NULL THEN 'no_connection'
                WHEN NOT json_valid(body) THEN 'not_json'
                WHEN answer::VARCHAR IN ('{}', '[]', 'null', '""', 'false')
                  OR try_cast(answer::VARCHAR AS DOUBLE) = 0 THEN 'empty'
                WHEN json_array_length(answer, '$.results') > 0 THEN 'records'
                ELSE 'no_records' END AS outcome,
           if(outcome = 'no_records', answer ->> '$.error_code', NULL) AS error_code
    FROM answers
)
SELECT *, polls / sum(polls) OVER (PARTITION BY window_start) AS share
FROM (SELECT *, count(*) AS polls FROM outcomes GROUP BY ALL)
"""

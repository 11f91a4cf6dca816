"""DuckDB reference queries for the station reports. Spatial queries use brute-force joins."""

VALID_COORDINATES_SQL = """(
abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude != 0 OR latitude != 0))"""

REPORT_TIME_SQL = r"""(
CASE WHEN duedate NOT LIKE '0000%' AND regexp_full_match(
        duedate, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
     THEN try_cast(duedate AS TIMESTAMPTZ) END)"""

_UTC_TIMESTAMP_SQL = "timezone('UTC', timestamp)"
_HOUR_START_SQL = f"timezone('UTC', date_trunc('hour', {_UTC_TIMESTAMP_SQL}))"
_VALID_READINGS_SQL = """(
SELECT * FROM station_readings WHERE stationcode IS NOT NULL AND numbikesavailable >= 0)"""
_BIKE_LEVELS_SQL = f"""(
SELECT stationcode, timestamp, max(numbikesavailable) AS bikes FROM {_VALID_READINGS_SQL} GROUP BY ALL)"""
_STATION_WINDOW_SQL = "(PARTITION BY stationcode ORDER BY timestamp)"

_LATEST_POSITIONS_SQL = f"""(
SELECT stationcode, longitude, latitude FROM station_readings
WHERE stationcode IS NOT NULL AND {VALID_COORDINATES_SQL}
QUALIFY row_number() OVER (
    PARTITION BY stationcode ORDER BY timestamp DESC, longitude DESC, latitude DESC) = 1)"""

_DISTANCE_METRES_SQL = """
round(2 * 6371000 * asin(least(1, sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * sin(radians(b.longitude - a.longitude) / 2) ** 2))))::INT"""

STATION_REPORTS_SQL = """
SELECT stationcode, duedate, numbikesavailable, numdocksavailable, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen, count(DISTINCT timestamp) AS polls
FROM station_readings WHERE stationcode IS NOT NULL AND duedate IS NOT NULL GROUP BY ALL
"""

LATEST_STATUS_SQL = """
SELECT stationcode, name, capacity, numbikesavailable, numdocksavailable, is_renting, is_returning,
       timestamp
FROM station_readings WHERE stationcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stationcode ORDER BY timestamp DESC,
    numbikesavailable DESC NULLS LAST, numdocksavailable DESC NULLS LAST, capacity DESC NULLS LAST,
    name DESC NULLS LAST, is_renting DESC NULLS LAST, is_returning DESC NULLS LAST) = 1
"""

FRESHNESS_SQL = f"""
SELECT stationcode, max(timestamp) AS last_seen, max({REPORT_TIME_SQL}) AS last_report,
       CASE WHEN last_seen < (SELECT max(timestamp) FROM station_readings) - INTERVAL 6 HOUR
                THEN 'gone'
            WHEN last_report IS NULL OR last_report < last_seen - INTERVAL 6 HOUR THEN 'stale'
            ELSE 'live' END AS status
FROM station_readings WHERE stationcode IS NOT NULL GROUP BY stationcode
"""

ATTRIBUTE_HISTORY_SQL = f"""
WITH kept AS (
    SELECT stationcode, timestamp, name, capacity FROM station_readings
    WHERE stationcode IS NOT NULL AND name IS NOT NULL AND capacity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stationcode, timestamp ORDER BY capacity DESC, name DESC) = 1
), changes AS (
    SELECT * FROM kept
    QUALIFY lag(name) OVER {_STATION_WINDOW_SQL} IS DISTINCT FROM name
         OR lag(capacity) OVER {_STATION_WINDOW_SQL} != capacity
)
SELECT stationcode, (row_number() OVER {_STATION_WINDOW_SQL})::INT AS version, name, capacity,
       timestamp AS valid_from, lead(timestamp) OVER {_STATION_WINDOW_SQL} AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
"""

STOCKOUT_PERIODS_SQL = f"""
WITH kept AS (
    SELECT stationcode, timestamp,
           CASE WHEN numbikesavailable = 0 AND numdocksavailable = 0 THEN 'dead'
                WHEN numbikesavailable = 0 THEN 'empty'
                WHEN numdocksavailable = 0 THEN 'full' ELSE 'normal' END AS state
    FROM {_VALID_READINGS_SQL} WHERE numdocksavailable >= 0
    QUALIFY row_number() OVER (PARTITION BY stationcode, timestamp
                               ORDER BY numbikesavailable DESC, numdocksavailable DESC) = 1
), islands AS (
    SELECT *, row_number() OVER {_STATION_WINDOW_SQL}
              - row_number() OVER (PARTITION BY stationcode, state ORDER BY timestamp) AS island
    FROM kept
), spells AS (
    SELECT stationcode, state, min(timestamp) AS started_at, count(*) AS readings
    FROM islands GROUP BY stationcode, state, island
)
SELECT stationcode, started_at, state,
       lead(started_at) OVER (PARTITION BY stationcode ORDER BY started_at) AS ended_at, readings,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM spells QUALIFY state != 'normal'
"""

DAILY_UPTIME_SQL = f"""
WITH states AS (
    SELECT stationcode, timestamp, bool_and(
        lower(is_installed) = 'oui' AND lower(is_renting) = 'oui' AND lower(is_returning) = 'oui'
    ) AS in_service
    FROM station_readings
    WHERE stationcode || is_installed || is_renting || is_returning IS NOT NULL GROUP BY ALL
), periods AS (
    SELECT stationcode, in_service, {_UTC_TIMESTAMP_SQL} AS since,
           least(lead({_UTC_TIMESTAMP_SQL}) OVER {_STATION_WINDOW_SQL}, since + INTERVAL 1 HOUR) AS until,
           date_trunc('day', since) + INTERVAL 1 DAY AS midnight
    FROM states
), pieces AS (
    SELECT stationcode, in_service, since, least(until, midnight) AS until FROM periods
    UNION ALL
    SELECT stationcode, in_service, midnight, until FROM periods WHERE until > midnight
)
SELECT stationcode, since::DATE AS day,
       sum(epoch_us(until) - epoch_us(since)) / 1e6 AS covered_seconds,
       sum(if(in_service, epoch_us(until) - epoch_us(since), 0)) / 1e6 AS service_seconds,
       service_seconds / covered_seconds AS uptime
FROM pieces GROUP BY 1, 2
"""

BIKE_FLOWS_SQL = f"""
SELECT stationcode, {_UTC_TIMESTAMP_SQL}::DATE AS day, count(*) AS steps,
       sum(greatest(step, 0))::BIGINT AS arrivals, sum(greatest(-step, 0))::BIGINT AS departures,
       arrivals - departures AS net_change
FROM (SELECT *, bikes - lag(bikes) OVER {_STATION_WINDOW_SQL} AS step FROM {_BIKE_LEVELS_SQL})
WHERE step IS NOT NULL GROUP BY 1, 2
"""

HOURLY_AVAILABILITY_SQL = f"""
SELECT stationcode, {_HOUR_START_SQL} AS hour_start, count(*) AS readings,
       avg(numbikesavailable) AS mean_bikes, min(numbikesavailable) AS min_bikes,
       max(numbikesavailable) AS max_bikes,
       avg(numbikesavailable / capacity) FILTER (capacity > 0) AS mean_fill
FROM {_VALID_READINGS_SQL} GROUP BY ALL
"""

ANOMALIES_SQL = f"""
WITH situated AS (
    SELECT *, (stationcode, hour({_UTC_TIMESTAMP_SQL}), isodow({_UTC_TIMESTAMP_SQL}) >= 6) AS situation FROM {_BIKE_LEVELS_SQL}
), centred AS (
    SELECT *, median(bikes::DOUBLE) OVER (PARTITION BY situation) AS usual_bikes FROM situated
)
SELECT stationcode, timestamp, bikes AS numbikesavailable, usual_bikes,
       greatest(median(abs(bikes - usual_bikes)) OVER (PARTITION BY situation), 1) AS spread
FROM centred QUALIFY abs(bikes - usual_bikes) > 5 * spread
"""

COMMUNE_ROLLUP_SQL = f"""
SELECT CASE grouping(day, code_insee_commune) WHEN 0 THEN 'commune_day' WHEN 1 THEN 'day'
                                              ELSE 'total' END AS level,
       code_insee_commune, day, count(DISTINCT stationcode) AS stations, count(*) AS readings,
       avg(numbikesavailable) AS mean_bikes,
       sum(ebike) FILTER (mechanical IS NOT NULL) / nullif(sum(ebike::BIGINT + mechanical), 0)
           AS ebike_share
FROM (SELECT *, {_UTC_TIMESTAMP_SQL}::DATE AS day FROM {_VALID_READINGS_SQL})
GROUP BY ROLLUP (day, code_insee_commune) HAVING count(*) > 0
"""

HOURLY_FLEET_SQL = f"""
WITH represented AS (
    SELECT *
    FROM (SELECT *, {_HOUR_START_SQL} + to_hours(unnest([0, 1, 2, 3])) AS as_of FROM {_VALID_READINGS_SQL})
    WHERE timestamp <= as_of AND as_of < timestamp + INTERVAL 3 HOUR
    QUALIFY row_number() OVER (PARTITION BY stationcode, as_of ORDER BY timestamp DESC,
        numbikesavailable DESC, code_insee_commune DESC NULLS LAST) = 1
)
SELECT as_of, code_insee_commune, count(*) AS stations, sum(numbikesavailable)::BIGINT AS bikes
FROM represented GROUP BY ALL
"""

EMPTIEST_STATIONS_SQL = f"""
WITH stations AS (
    SELECT code_insee_commune, stationcode, count(*) AS readings,
           count(*) FILTER (numbikesavailable = 0) / count(*) AS empty_share
    FROM {_VALID_READINGS_SQL} WHERE code_insee_commune IS NOT NULL AND lower(is_renting) = 'oui' GROUP BY ALL
)
SELECT code_insee_commune, (row_number() OVER (
           PARTITION BY code_insee_commune ORDER BY empty_share DESC, stationcode))::INT AS place,
       stationcode, readings, empty_share
FROM stations QUALIFY place <= 3
"""

OCCUPANCY_GRID_SQL = f"""
SELECT floor(longitude * 100)::INT AS cell_x, floor(latitude * 100)::INT AS cell_y,
       hour({_UTC_TIMESTAMP_SQL})::INT AS hour_of_day, count(DISTINCT stationcode) AS stations,
       count(*) AS readings, sum(numbikesavailable) / sum(capacity) AS fill
FROM {_VALID_READINGS_SQL} WHERE capacity > 0 AND {VALID_COORDINATES_SQL} GROUP BY ALL
"""

NEAREST_NEIGHBOURS_SQL = f"""
WITH pairs AS (
    SELECT a.stationcode, b.stationcode AS neighbour, {_DISTANCE_METRES_SQL} AS distance_m
    FROM {_LATEST_POSITIONS_SQL} AS a JOIN {_LATEST_POSITIONS_SQL} AS b ON a.stationcode != b.stationcode
)
SELECT stationcode,
       (row_number() OVER (PARTITION BY stationcode ORDER BY distance_m, neighbour))::INT AS place,
       neighbour, distance_m
FROM pairs WHERE distance_m <= 1000 QUALIFY place <= 3
"""

ALTERNATIVES_WHEN_EMPTY_SQL = f"""
WITH kept AS (
    SELECT stationcode, {_HOUR_START_SQL} AS hour_start, numbikesavailable AS bikes, longitude, latitude
    FROM {_VALID_READINGS_SQL} WHERE lower(is_renting) = 'oui' AND {VALID_COORDINATES_SQL}
    QUALIFY row_number() OVER (PARTITION BY stationcode, hour_start
        ORDER BY timestamp DESC, bikes DESC, longitude DESC, latitude DESC) = 1
), nearest AS (
    SELECT a.stationcode, a.hour_start, b.stationcode AS alternative, {_DISTANCE_METRES_SQL} AS distance_m,
           b.bikes AS alternative_bikes
    FROM kept AS a JOIN kept AS b ON a.hour_start = b.hour_start
    WHERE a.bikes = 0 AND b.bikes > 0 AND distance_m <= 500
    QUALIFY row_number() OVER (
        PARTITION BY a.stationcode, a.hour_start ORDER BY distance_m, alternative) = 1
)
SELECT stationcode, hour_start, alternative, distance_m, alternative_bikes
FROM kept LEFT JOIN nearest USING (stationcode, hour_start) WHERE bikes = 0
"""

WALK_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.stationcode AS here, b.stationcode AS there
    FROM {_LATEST_POSITIONS_SQL} AS a JOIN {_LATEST_POSITIONS_SQL} AS b ON {_DISTANCE_METRES_SQL} <= 300
), reachable (stationcode, reached) AS (
    SELECT here, there FROM links
    UNION
    SELECT stationcode, there FROM reachable JOIN links ON here = reached
)
SELECT stationcode, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable GROUP BY stationcode
"""

# Greedy matching: each step picks the closest pair and drops all pairs with its donor or receiver.
REBALANCING_MOVES_SQL = f"""
WITH RECURSIVE latest AS (
    SELECT stationcode, numbikesavailable AS bikes, capacity, longitude, latitude
    FROM {_VALID_READINGS_SQL} WHERE capacity > 0 AND {VALID_COORDINATES_SQL}
    QUALIFY row_number() OVER (PARTITION BY stationcode
        ORDER BY timestamp DESC, bikes DESC, capacity DESC, longitude DESC, latitude DESC) = 1
), candidates AS (
    SELECT a.stationcode AS donor, b.stationcode AS receiver, {_DISTANCE_METRES_SQL} AS distance_m,
           least(a.bikes - a.capacity // 2, b.capacity // 2 - b.bikes) AS bikes_to_move
    FROM latest AS a JOIN latest AS b
      ON a.bikes >= 0.75 * a.capacity AND b.bikes <= 0.25 * b.capacity
    WHERE distance_m <= 1000
), remaining AS (
    SELECT 0 AS step, * FROM candidates
    UNION ALL
    SELECT step + 1, donor, receiver, distance_m, bikes_to_move FROM remaining
    WINDOW closest_first AS (ORDER BY distance_m, donor, receiver)
    QUALIFY donor != first(donor) OVER closest_first
        AND receiver != first(receiver) OVER closest_first
)
SELECT * EXCLUDE (step) FROM remaining
QUALIFY row_number() OVER (PARTITION BY step ORDER BY distance_m, donor, receiver) = 1
"""

RELOCATIONS_SQL = f"""
WITH kept AS (
    SELECT stationcode, timestamp, longitude, latitude FROM station_readings
    WHERE stationcode IS NOT NULL AND {VALID_COORDINATES_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY stationcode, timestamp ORDER BY longitude DESC, latitude DESC) = 1
)
SELECT b.stationcode, b.timestamp AS moved_at, a.longitude AS from_longitude,
       a.latitude AS from_latitude, b.longitude, b.latitude, {_DISTANCE_METRES_SQL} AS distance_m
FROM kept AS b ASOF JOIN kept AS a ON a.stationcode = b.stationcode AND b.timestamp > a.timestamp
WHERE distance_m >= 25
"""

AVAILABILITY_PROBABILITY_SQL = f"""
WITH days AS (
    SELECT stationcode, {_UTC_TIMESTAMP_SQL}::DATE AS day, hour({_UTC_TIMESTAMP_SQL})::INT AS hour_of_day,
           avg((numbikesavailable > 0 AND lower(is_renting) = 'oui')::INT) AS with_bike,
           avg((numdocksavailable > 0 AND lower(is_returning) = 'oui')::INT) AS with_dock
    FROM {_VALID_READINGS_SQL}
    WHERE numdocksavailable >= 0 AND is_renting || is_returning IS NOT NULL GROUP BY ALL
)
SELECT stationcode, isodow(day) >= 6 AS weekend, hour_of_day, count(*) AS days,
       avg(with_bike) AS bike_chance, avg(with_dock) AS dock_chance
FROM days GROUP BY ALL
"""

"""DuckDB statements that state what some jobs return, used to test them.

Each statement runs over views named after the landed tables.  The shared
prefix parses topic records by the same rules as the Spark jobs.
"""

# Parse telemetry_log rows into reason and reading columns (DuckDB dialect).
TOPIC_PARSE_CTE = r"""
WITH tl_raw AS (
  SELECT key, value, "partition", "offset", "timestamp", try(decode(value)) AS line
  FROM telemetry_log
), tl_f AS (
  SELECT *, string_split(line, ';') AS f FROM tl_raw
), tl_c AS (
  SELECT *, f[1] AS dev, f[2] AS tm, regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS sp FROM tl_f
), tl_p AS (
  SELECT *,
    CASE WHEN regexp_full_match(tm, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}')
         THEN timezone('UTC', try_strptime(substr(tm, 1, 19), '%Y-%m-%d %H:%M:%S')
                              + to_milliseconds(CAST(rpad(substr(tm, 21), 3, '0') AS BIGINT))) END AS et,
    CASE WHEN regexp_full_match(sp, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(sp AS DOUBLE)) THEN try_cast(sp AS DOUBLE) END AS spd
  FROM tl_c
), tl AS (
  SELECT *, CASE
      WHEN value IS NOT NULL AND line IS NULL THEN 'bad_encoding'
      WHEN value IS NULL OR len(f) < 3 OR coalesce(dev, '') = '' OR coalesce(tm, '') = ''
           OR coalesce(sp, '') = '' THEN 'missing_field'
      WHEN et IS NULL THEN 'bad_time'
      WHEN spd IS NULL THEN 'bad_speed' END AS reason
  FROM tl_p
), readings AS (
  SELECT dev AS device_id, et AS event_time, spd AS speed, "timestamp" AS arrival_time, "partition" AS part
  FROM tl WHERE reason IS NULL
), dedup AS (
  SELECT device_id, event_time, arg_min(speed, (arrival_time, speed)) AS speed, min(arrival_time) AS arrival_time
  FROM readings GROUP BY device_id, event_time
)
"""

# Gap trips over ``dedup`` with a 2-minute gap (DuckDB dialect).
TOPIC_TRIPS_CTE = TOPIC_PARSE_CTE + r"""
, g1 AS (
  SELECT *, epoch_ms(event_time) AS ms,
    CASE WHEN epoch_ms(event_time) - lag(epoch_ms(event_time)) OVER (PARTITION BY device_id ORDER BY event_time) <= 120000
         THEN 0 ELSE 1 END AS opens
  FROM dedup
), g2 AS (
  SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS trip_no FROM g1
), trips AS (
  SELECT md5(device_id || '|' || CAST(min(ms) AS VARCHAR)) AS trip_id, device_id,
         max(ms) - min(ms) AS duration_ms, count(*) AS num_events, max(speed) AS speed_max,
         min(speed) AS speed_min, sum(speed) / count(*) AS speed_avg,
         min(event_time) AS start_time, max(event_time) AS end_time
  FROM g2 GROUP BY device_id, trip_no
)
"""

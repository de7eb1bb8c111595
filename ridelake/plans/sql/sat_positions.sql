-- Position satellite straight from the GPS log, for DuckDB.
WITH p AS (
  SELECT event_id, msg_offset,
         CAST(round(CAST(CAST(coordinates.latitude AS VARCHAR) AS DECIMAL(38,12)), 10) AS DECIMAL(20,10)) AS latitude,
         CAST(round(CAST(CAST(coordinates.longitude AS VARCHAR) AS DECIMAL(38,12)), 10) AS DECIMAL(20,10)) AS longitude,
         CAST(round(CAST(CAST(speed_kmh AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS speed,
         passengers_estimated,
         CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t
  FROM vehicle_positions
), d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, t ORDER BY msg_offset DESC) AS rn
    FROM p WHERE event_id IS NOT NULL AND t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01')
  WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(latitude) OVER w AS p1, lag(longitude) OVER w AS p2,
         lag(speed) OVER w AS p3, lag(passengers_estimated) OVER w AS p4
  FROM d WINDOW w AS (PARTITION BY event_id ORDER BY t)
), c AS (
  SELECT * FROM l
  WHERE k = 1 OR latitude IS DISTINCT FROM p1 OR longitude IS DISTINCT FROM p2
     OR speed IS DISTINCT FROM p3 OR passengers_estimated IS DISTINCT FROM p4
), v AS (
  SELECT *, lead(t) OVER (PARTITION BY event_id ORDER BY t) AS nxt FROM c
)
SELECT md5('positions|' || event_id) AS id, event_id AS position_event_id, latitude, longitude, speed,
       passengers_estimated, t AS created_at, t AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current
FROM v

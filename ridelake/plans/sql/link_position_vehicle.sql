-- Link l_position_vehicle straight from the GPS log, for DuckDB.
WITH p AS (
  SELECT event_id, vehicle_id, msg_offset, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions
), d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, t ORDER BY msg_offset DESC) AS rn
    FROM p WHERE event_id IS NOT NULL AND t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01')
  WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(vehicle_id) OVER w AS pv
  FROM d WINDOW w AS (PARTITION BY event_id ORDER BY t)
)
SELECT md5('l_position_vehicle|' || event_id) AS id, event_id AS position_event_id, vehicle_id, t AS load_date
FROM l WHERE k = 1 OR vehicle_id IS DISTINCT FROM pv

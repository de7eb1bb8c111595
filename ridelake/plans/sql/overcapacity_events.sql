-- Events whose passenger estimate exceeds the capacity in effect, for DuckDB.
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions
  WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL
), e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) AS k FROM p WHERE t IS NOT NULL)
  WHERE k = 1
), vc AS (
  SELECT *, epoch_ms(__ts_ms) AS vt FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM vehicle_changes) WHERE rn = 1)
), ec AS (
  SELECT e.*, CASE WHEN vc.__op <> 'd' THEN vc.capacity END AS capacity
  FROM e ASOF LEFT JOIN vc ON e.vehicle_id = vc.vehicle_id AND e.t >= vc.vt
)
SELECT event_id, vehicle_id, t AS event_time, passengers_estimated, capacity,
       passengers_estimated - capacity AS excess
FROM ec WHERE passengers_estimated > capacity

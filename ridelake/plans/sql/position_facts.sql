-- One fact row per loadable GPS event with its vehicle's current route, for DuckDB.
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions
), e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY t DESC, msg_offset DESC) AS k
    FROM p WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL AND t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01')
  WHERE k = 1
), vc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM vehicle_changes) WHERE rn = 1
), vr AS (
  SELECT vehicle_id, route_id FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY __ts_ms DESC) AS k
    FROM vc WHERE __op <> 'd') WHERE k = 1
)
SELECT e.event_id, e.vehicle_id, vr.route_id, e.t AS event_time, date_trunc('hour', e.t) AS hour_ts,
       CAST(round(CAST(CAST(e.speed_kmh AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS speed,
       e.passengers_estimated
FROM e LEFT JOIN vr USING (vehicle_id)

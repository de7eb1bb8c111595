-- Events whose reported route number differs from the assigned route's, for DuckDB.
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions
  WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL AND route_number IS NOT NULL
), e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) AS k FROM p WHERE t IS NOT NULL)
  WHERE k = 1
), vc AS (
  SELECT *, epoch_ms(__ts_ms) AS vt FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM vehicle_changes) WHERE rn = 1)
), rc AS (
  SELECT *, epoch_ms(__ts_ms) AS rt FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM route_changes) WHERE rn = 1)
), a AS (
  SELECT e.event_id, e.vehicle_id, e.t, e.route_number AS reported_number,
         CASE WHEN vc.__op <> 'd' THEN vc.route_id END AS assigned_route_id
  FROM e ASOF LEFT JOIN vc ON e.vehicle_id = vc.vehicle_id AND e.t >= vc.vt
), b AS (
  SELECT a.*, CASE WHEN rc.__op <> 'd' THEN rc.route_number END AS assigned_number
  FROM a ASOF LEFT JOIN rc ON a.assigned_route_id = rc.route_id AND a.t >= rc.rt
)
SELECT event_id, vehicle_id, t AS event_time, reported_number, assigned_route_id, assigned_number
FROM b WHERE assigned_number IS NULL OR reported_number <> assigned_number

-- Current version of each route, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM route_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(route_number) OVER w AS p1, lag(vehicle_type) OVER w AS p2,
         lag(base_fare) OVER w AS p3, lag(__op = 'd') OVER w AS pd
  FROM d WINDOW w AS (PARTITION BY route_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR route_number IS DISTINCT FROM p1 OR vehicle_type IS DISTINCT FROM p2
     OR base_fare IS DISTINCT FROM p3 OR (__op = 'd') IS DISTINCT FROM pd
), v AS (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY __ts_ms DESC) AS r FROM c
)
SELECT route_id, route_number, vehicle_type, base_fare, epoch_ms(__ts_ms) AS valid_from
FROM v WHERE r = 1 AND __op <> 'd'

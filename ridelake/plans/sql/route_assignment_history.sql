-- Intervals during which each vehicle served each route, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM vehicle_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(route_id) OVER w AS p, lag(__op = 'd') OVER w AS pd
  FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR route_id IS DISTINCT FROM p OR (__op = 'd') IS DISTINCT FROM pd
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY vehicle_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT vehicle_id, route_id, epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to
FROM v WHERE __op <> 'd' AND route_id IS NOT NULL

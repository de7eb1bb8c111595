-- Newest route assignment per vehicle and since when it holds, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM vehicle_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(route_id) OVER w AS p
  FROM d WHERE __op <> 'd' WINDOW w AS (PARTITION BY vehicle_id ORDER BY __ts_ms)
), c AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY __ts_ms DESC) AS r
  FROM l WHERE k = 1 OR route_id IS DISTINCT FROM p
)
SELECT vehicle_id, route_id, epoch_ms(__ts_ms) AS since FROM c WHERE r = 1

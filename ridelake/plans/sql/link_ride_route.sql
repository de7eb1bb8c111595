-- Link l_ride_route straight from the change log, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(route_id) OVER w AS p
  FROM d WHERE __op <> 'd' WINDOW w AS (PARTITION BY ride_id ORDER BY __ts_ms)
)
SELECT md5('l_ride_route|' || ride_id) AS id, ride_id, route_id, epoch_ms(__ts_ms) AS load_date
FROM l WHERE k = 1 OR route_id IS DISTINCT FROM p

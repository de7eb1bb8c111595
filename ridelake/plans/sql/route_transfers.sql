-- Changes from one route to another within 1800 seconds, for DuckDB.
WITH rides AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k FROM ride_changes)
  WHERE k = 1 AND __op <> 'd'
), l AS (
  SELECT *, lag(route_id) OVER w AS before, lag(end_time) OVER w AS ended
  FROM rides WHERE user_id IS NOT NULL AND start_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY start_time, ride_id)
)
SELECT before AS from_route_id, route_id AS to_route_id, count(*) AS transfers, count(DISTINCT user_id) AS riders,
       avg((start_time - ended) / 1e6) AS avg_wait_sec
FROM l WHERE before <> route_id AND start_time - ended BETWEEN 0 AND 1800000000 GROUP BY 1, 2

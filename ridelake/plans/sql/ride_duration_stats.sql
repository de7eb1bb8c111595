-- Ride duration distribution per route, for DuckDB.
WITH rc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), rides AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC) AS k FROM rc)
  WHERE k = 1 AND __op <> 'd'
), d AS (
  SELECT route_id, (end_time - start_time) / 1e6 AS d FROM rides WHERE route_id IS NOT NULL
)
SELECT route_id, count(*) AS rides, count(d) AS finished, count(*) FILTER (WHERE d < 0) AS negative,
       avg(d) FILTER (WHERE d >= 0) AS avg_sec,
       quantile_cont(d, 0.5) FILTER (WHERE d >= 0) AS p50_sec,
       quantile_cont(d, 0.95) FILTER (WHERE d >= 0) AS p95_sec
FROM d GROUP BY route_id

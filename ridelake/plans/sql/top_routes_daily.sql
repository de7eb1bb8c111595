-- The five busiest routes of each day, for DuckDB.
WITH rc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), rides AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC) AS k FROM rc)
  WHERE k = 1 AND __op <> 'd'
), per AS (
  SELECT CAST(make_timestamp(start_time) AS DATE) AS day, route_id, count(*) AS rides
  FROM rides WHERE route_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2
)
SELECT day, rank, route_id, rides FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY rides DESC, route_id ASC) AS INTEGER) AS rank
  FROM per) WHERE rank <= 5

-- Daily rides, riders and first-time riders, for DuckDB.
WITH rc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), rides AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC) AS k FROM rc)
  WHERE k = 1 AND __op <> 'd'
), r AS (
  SELECT user_id, CAST(make_timestamp(start_time) AS DATE) AS day FROM rides WHERE start_time IS NOT NULL
), f AS (
  SELECT user_id, min(day) AS day FROM r WHERE user_id IS NOT NULL GROUP BY user_id
), n AS (
  SELECT day, count(*) AS new_riders FROM f GROUP BY day
)
SELECT r.day, count(*) AS rides, count(DISTINCT r.user_id) AS riders,
       coalesce(any_value(n.new_riders), 0) AS new_riders
FROM r LEFT JOIN n USING (day) GROUP BY r.day

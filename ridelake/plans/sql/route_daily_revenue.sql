-- Rides and successful revenue per route and day, for DuckDB.
WITH rc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), rides AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC) AS k FROM rc)
  WHERE k = 1 AND __op <> 'd'
), pc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), pays AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY __ts_ms DESC) AS k FROM pc)
  WHERE k = 1 AND __op <> 'd'
), pr AS (
  SELECT ride_id, count(*) FILTER (WHERE status = 'success') AS s,
         sum(amount) FILTER (WHERE status = 'success') AS amt
  FROM pays WHERE ride_id IS NOT NULL GROUP BY ride_id
)
SELECT r.route_id, CAST(make_timestamp(r.start_time) AS DATE) AS day, count(*) AS rides,
       count(*) FILTER (WHERE pr.s > 0) AS paid_rides,
       CAST(coalesce(sum(pr.amt), 0) AS DECIMAL(20,2)) AS revenue
FROM rides r LEFT JOIN pr USING (ride_id)
WHERE r.route_id IS NOT NULL
GROUP BY 1, 2

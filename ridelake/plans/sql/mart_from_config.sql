-- Rides, successful payments and revenue per vehicle and day, straight from the change logs, for DuckDB.
WITH rides AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k FROM ride_changes)
  WHERE k = 1 AND __op <> 'd'
), vehicles AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k FROM vehicle_changes) WHERE k = 1 AND __op <> 'd'
), payments AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k FROM payment_changes) WHERE k = 1 AND __op <> 'd'
), paid AS (
  SELECT ride_id, count(*) AS n, sum(amount) AS amount FROM payments WHERE status = 'success' AND ride_id IS NOT NULL GROUP BY 1
)
SELECT CAST(make_timestamp(r.start_time) AS DATE) AS day, r.vehicle_id, any_value(v.licence_plate) AS license_plate, count(*) AS rides_cnt,
       coalesce(sum(p.n), 0) AS success_payments_cnt, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(20,2)) AS revenue_sum
FROM rides r LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id LEFT JOIN paid p ON p.ride_id = r.ride_id
WHERE r.vehicle_id IS NOT NULL GROUP BY 1, 2

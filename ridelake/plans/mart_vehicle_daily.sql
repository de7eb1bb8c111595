-- Rides, successful payments and revenue per vehicle and day of ride start. Spark SQL over the vault tables.
WITH vehicles_of_rides AS (
  SELECT ride_id, max_by(vehicle_id, load_date) AS vehicle_id FROM l_ride_vehicle GROUP BY ride_id
), rides_of_payments AS (
  SELECT payment_id, max_by(ride_id, load_date) AS ride_id FROM l_ride_payment GROUP BY payment_id
), paid AS (
  SELECT r.ride_id, count(*) AS payments, sum(p.amount) AS amount
  FROM rides_of_payments r JOIN s_payments p ON p.payment_id = r.payment_id AND p.is_current AND p.status = 'success'
  GROUP BY r.ride_id
), daily AS (
  SELECT CAST(s.start_time AS DATE) AS day, v.vehicle_id, count(*) AS rides_cnt,
         coalesce(sum(p.payments), 0) AS success_payments_cnt, coalesce(sum(p.amount), 0) AS revenue
  FROM s_rides s JOIN vehicles_of_rides v ON v.ride_id = s.ride_id AND v.vehicle_id IS NOT NULL
  LEFT JOIN paid p ON p.ride_id = s.ride_id
  WHERE s.is_current
  GROUP BY 1, 2
)
SELECT d.day, d.vehicle_id, c.license_plate, d.rides_cnt, d.success_payments_cnt, CAST(d.revenue AS DECIMAL(20, 2)) AS revenue_sum
FROM daily d LEFT JOIN s_vehicles c ON c.vehicle_id = d.vehicle_id AND c.is_current;

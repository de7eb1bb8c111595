-- City KPI mart straight from the change logs (no vault), for DuckDB.
WITH rc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), ride_last AS (
  SELECT ride_id, __op FROM (
    SELECT ride_id, __op, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC) AS k FROM rc)
  WHERE k = 1
), rides AS (
  SELECT n.ride_id, n.user_id, n.route_id, n.vehicle_id, n.start_time, n.end_time, n.fare_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC) AS k
        FROM rc WHERE __op <> 'd') n
  JOIN ride_last l ON l.ride_id = n.ride_id AND l.__op <> 'd'
  WHERE n.k = 1
), pc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), pay_last AS (
  SELECT payment_id, __op, status, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY __ts_ms DESC) AS k FROM pc)
  WHERE k = 1
), pay_ride AS (
  SELECT payment_id, ride_id FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY __ts_ms DESC) AS k
    FROM pc WHERE __op <> 'd')
  WHERE k = 1 AND ride_id IS NOT NULL
), payments AS (
  SELECT r.payment_id, r.ride_id,
         CASE WHEN l.__op <> 'd' THEN l.status END AS status,
         CASE WHEN l.__op <> 'd' THEN l.amount END AS amount
  FROM pay_ride r JOIN pay_last l USING (payment_id)
), facts AS (
  SELECT r.*, p.payment_id, p.status, p.amount, make_timestamp(r.start_time) AS start_ts,
         date_trunc('hour', make_timestamp(r.start_time)) AS hour_ts
  FROM rides r LEFT JOIN payments p USING (ride_id)
  WHERE r.route_id IS NOT NULL
), rtc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM route_changes) WHERE rn = 1
), rtl AS (
  SELECT *, row_number() OVER w AS k, lag(route_number) OVER w AS p_num,
         lag(vehicle_type) OVER w AS p_type, lag(base_fare) OVER w AS p_fare,
         lag(__op = 'd') OVER w AS p_del
  FROM rtc WINDOW w AS (PARTITION BY route_id ORDER BY __ts_ms)
), rtk AS (
  SELECT * FROM rtl
  WHERE k = 1 OR route_number IS DISTINCT FROM p_num OR vehicle_type IS DISTINCT FROM p_type
     OR base_fare IS DISTINCT FROM p_fare OR (__op = 'd') IS DISTINCT FROM p_del
), route_versions AS (
  SELECT * FROM (
    SELECT route_id, vehicle_type, __op, epoch_ms(__ts_ms) AS vf,
           epoch_ms(lead(__ts_ms) OVER (PARTITION BY route_id ORDER BY __ts_ms)) AS vt
    FROM rtk) WHERE __op <> 'd'
), uc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM user_changes) WHERE rn = 1
), ul AS (
  SELECT *, row_number() OVER w AS k, lag(name) OVER w AS p_name, lag(email) OVER w AS p_email,
         lag(created_at) OVER w AS p_created, lag(city) OVER w AS p_city,
         lag(__op = 'd') OVER w AS p_del
  FROM uc WINDOW w AS (PARTITION BY user_id ORDER BY __ts_ms)
), uk AS (
  SELECT * FROM ul
  WHERE k = 1 OR name IS DISTINCT FROM p_name OR email IS DISTINCT FROM p_email
     OR created_at IS DISTINCT FROM p_created OR city IS DISTINCT FROM p_city
     OR (__op = 'd') IS DISTINCT FROM p_del
), user_versions AS (
  SELECT * FROM (
    SELECT user_id, city, __op, epoch_ms(__ts_ms) AS vf,
           epoch_ms(lead(__ts_ms) OVER (PARTITION BY user_id ORDER BY __ts_ms)) AS vt
    FROM uk) WHERE __op <> 'd'
)
SELECT f.hour_ts, u.city, v.vehicle_type,
       count(*) AS rides_cnt,
       count(DISTINCT f.user_id) AS uniq_users_cnt,
       count(DISTINCT f.vehicle_id) AS active_vehicles_cnt_from_rides,
       CAST(coalesce(sum(CASE WHEN f.status = 'success' THEN f.amount END), 0) AS DECIMAL(20,2))
         AS revenue_sum
FROM facts f
LEFT JOIN user_versions u
  ON u.user_id = f.user_id AND u.vf <= f.start_ts AND (u.vt IS NULL OR f.start_ts < u.vt)
LEFT JOIN route_versions v
  ON v.route_id = f.route_id AND v.vf <= f.hour_ts AND (v.vt IS NULL OR f.hour_ts < v.vt)
GROUP BY f.hour_ts, u.city, v.vehicle_type

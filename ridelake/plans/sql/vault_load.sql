-- Row count of every vault table, each built straight from the logs, for DuckDB.
SELECT 'h_users' AS table_name, count(*) AS rows FROM (
WITH k AS (
  SELECT user_id, epoch_ms(__ts_ms) AS t FROM user_changes
  UNION ALL
  SELECT user_id, epoch_ms(__ts_ms) AS t FROM ride_changes
  UNION ALL
  SELECT user_id, epoch_ms(__ts_ms) AS t FROM payment_changes
)
SELECT md5('users|' || CAST(user_id AS VARCHAR)) AS id, user_id, min(t) AS load_date, 'transit-cdc' AS load_source
FROM k WHERE user_id IS NOT NULL GROUP BY user_id
)
UNION ALL
SELECT 'h_routes' AS table_name, count(*) AS rows FROM (
WITH k AS (
  SELECT route_id, epoch_ms(__ts_ms) AS t FROM route_changes
  UNION ALL
  SELECT route_id, epoch_ms(__ts_ms) AS t FROM vehicle_changes
  UNION ALL
  SELECT route_id, epoch_ms(__ts_ms) AS t FROM ride_changes
)
SELECT md5('routes|' || CAST(route_id AS VARCHAR)) AS id, route_id, min(t) AS load_date, 'transit-cdc' AS load_source
FROM k WHERE route_id IS NOT NULL GROUP BY route_id
)
UNION ALL
SELECT 'h_vehicles' AS table_name, count(*) AS rows FROM (
WITH k AS (
  SELECT vehicle_id, epoch_ms(__ts_ms) AS t FROM vehicle_changes
  UNION ALL
  SELECT vehicle_id, epoch_ms(__ts_ms) AS t FROM ride_changes
  UNION ALL
  SELECT vehicle_id AS vehicle_id, t FROM (SELECT vehicle_id, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions)
  WHERE t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01'
)
SELECT md5('vehicles|' || CAST(vehicle_id AS VARCHAR)) AS id, vehicle_id, min(t) AS load_date, 'transit-cdc' AS load_source
FROM k WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
)
UNION ALL
SELECT 'h_rides' AS table_name, count(*) AS rows FROM (
WITH k AS (
  SELECT ride_id, epoch_ms(__ts_ms) AS t FROM ride_changes
  UNION ALL
  SELECT ride_id, epoch_ms(__ts_ms) AS t FROM payment_changes
)
SELECT md5('rides|' || ride_id) AS id, ride_id, min(t) AS load_date, 'transit-cdc' AS load_source
FROM k WHERE ride_id IS NOT NULL GROUP BY ride_id
)
UNION ALL
SELECT 'h_payments' AS table_name, count(*) AS rows FROM (
WITH k AS (
  SELECT payment_id, epoch_ms(__ts_ms) AS t FROM payment_changes
)
SELECT md5('payments|' || payment_id) AS id, payment_id, min(t) AS load_date, 'transit-cdc' AS load_source
FROM k WHERE payment_id IS NOT NULL GROUP BY payment_id
)
UNION ALL
SELECT 'h_positions' AS table_name, count(*) AS rows FROM (
WITH k AS (
  SELECT event_id, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions
)
SELECT md5('positions|' || event_id) AS id, event_id AS position_event_id, min(t) AS load_date,
       'transit-gps' AS load_source
FROM k WHERE event_id IS NOT NULL AND t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01'
GROUP BY event_id
)
UNION ALL
SELECT 'l_route_vehicle' AS table_name, count(*) AS rows FROM (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM vehicle_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(route_id) OVER w AS p
  FROM d WHERE __op <> 'd' WINDOW w AS (PARTITION BY vehicle_id ORDER BY __ts_ms)
)
SELECT md5('l_route_vehicle|' || CAST(vehicle_id AS VARCHAR)) AS id, vehicle_id, route_id, epoch_ms(__ts_ms) AS load_date
FROM l WHERE k = 1 OR route_id IS DISTINCT FROM p
)
UNION ALL
SELECT 'l_user_payment' AS table_name, count(*) AS rows FROM (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(user_id) OVER w AS p
  FROM d WHERE __op <> 'd' WINDOW w AS (PARTITION BY payment_id ORDER BY __ts_ms)
)
SELECT md5('l_user_payment|' || payment_id) AS id, payment_id, user_id, epoch_ms(__ts_ms) AS load_date
FROM l WHERE k = 1 OR user_id IS DISTINCT FROM p
)
UNION ALL
SELECT 'l_ride_route' AS table_name, count(*) AS rows FROM (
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
)
UNION ALL
SELECT 'l_ride_payment' AS table_name, count(*) AS rows FROM (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(ride_id) OVER w AS p
  FROM d WHERE __op <> 'd' WINDOW w AS (PARTITION BY payment_id ORDER BY __ts_ms)
)
SELECT md5('l_ride_payment|' || payment_id) AS id, payment_id, ride_id, epoch_ms(__ts_ms) AS load_date
FROM l WHERE k = 1 OR ride_id IS DISTINCT FROM p
)
UNION ALL
SELECT 'l_ride_vehicle' AS table_name, count(*) AS rows FROM (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(vehicle_id) OVER w AS p
  FROM d WHERE __op <> 'd' WINDOW w AS (PARTITION BY ride_id ORDER BY __ts_ms)
)
SELECT md5('l_ride_vehicle|' || ride_id) AS id, ride_id, vehicle_id, epoch_ms(__ts_ms) AS load_date
FROM l WHERE k = 1 OR vehicle_id IS DISTINCT FROM p
)
UNION ALL
SELECT 'l_ride_user' AS table_name, count(*) AS rows FROM (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(user_id) OVER w AS p
  FROM d WHERE __op <> 'd' WINDOW w AS (PARTITION BY ride_id ORDER BY __ts_ms)
)
SELECT md5('l_ride_user|' || ride_id) AS id, ride_id, user_id, epoch_ms(__ts_ms) AS load_date
FROM l WHERE k = 1 OR user_id IS DISTINCT FROM p
)
UNION ALL
SELECT 'l_position_vehicle' AS table_name, count(*) AS rows FROM (
WITH p AS (
  SELECT event_id, vehicle_id, msg_offset, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions
), d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, t ORDER BY msg_offset DESC) AS rn
    FROM p WHERE event_id IS NOT NULL AND t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01')
  WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(vehicle_id) OVER w AS pv
  FROM d WINDOW w AS (PARTITION BY event_id ORDER BY t)
)
SELECT md5('l_position_vehicle|' || event_id) AS id, event_id AS position_event_id, vehicle_id, t AS load_date
FROM l WHERE k = 1 OR vehicle_id IS DISTINCT FROM pv
)
UNION ALL
SELECT 's_users' AS table_name, count(*) AS rows FROM (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM user_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(created_at) OVER w AS p_created_at, lag(city) OVER w AS p_city, lag(__op = 'd') OVER w AS p_del
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR name IS DISTINCT FROM p_name OR email IS DISTINCT FROM p_email OR created_at IS DISTINCT FROM p_created_at OR city IS DISTINCT FROM p_city OR (__op = 'd') IS DISTINCT FROM p_del
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY user_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT md5('users|' || CAST(user_id AS VARCHAR)) AS id, user_id, name, email, make_timestamp(created_at) AS created_at, city,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM v WHERE __op <> 'd'
)
UNION ALL
SELECT 's_routes' AS table_name, count(*) AS rows FROM (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM route_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(route_number) OVER w AS p_route_number, lag(vehicle_type) OVER w AS p_vehicle_type, lag(base_fare) OVER w AS p_base_fare, lag(__op = 'd') OVER w AS p_del
  FROM d WINDOW w AS (PARTITION BY route_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR route_number IS DISTINCT FROM p_route_number OR vehicle_type IS DISTINCT FROM p_vehicle_type OR base_fare IS DISTINCT FROM p_base_fare OR (__op = 'd') IS DISTINCT FROM p_del
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY route_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT md5('routes|' || CAST(route_id AS VARCHAR)) AS id, route_id, route_number, vehicle_type, base_fare,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM v WHERE __op <> 'd'
)
UNION ALL
SELECT 's_vehicles' AS table_name, count(*) AS rows FROM (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM vehicle_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(licence_plate) OVER w AS p_licence_plate, lag(capacity) OVER w AS p_capacity, lag(__op = 'd') OVER w AS p_del
  FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR licence_plate IS DISTINCT FROM p_licence_plate OR capacity IS DISTINCT FROM p_capacity OR (__op = 'd') IS DISTINCT FROM p_del
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY vehicle_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT md5('vehicles|' || CAST(vehicle_id AS VARCHAR)) AS id, vehicle_id, licence_plate AS license_plate, capacity,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM v WHERE __op <> 'd'
)
UNION ALL
SELECT 's_rides' AS table_name, count(*) AS rows FROM (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(start_time) OVER w AS p_start_time, lag(end_time) OVER w AS p_end_time, lag(fare_amount) OVER w AS p_fare_amount, lag(__op = 'd') OVER w AS p_del
  FROM d WINDOW w AS (PARTITION BY ride_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR start_time IS DISTINCT FROM p_start_time OR end_time IS DISTINCT FROM p_end_time OR fare_amount IS DISTINCT FROM p_fare_amount OR (__op = 'd') IS DISTINCT FROM p_del
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY ride_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT md5('rides|' || ride_id) AS id, ride_id, make_timestamp(start_time) AS start_time, make_timestamp(end_time) AS end_time, fare_amount,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM v WHERE __op <> 'd'
)
UNION ALL
SELECT 's_payments' AS table_name, count(*) AS rows FROM (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(amount) OVER w AS p_amount, lag(payment_method) OVER w AS p_payment_method, lag(status) OVER w AS p_status, lag(created_at) OVER w AS p_created_at, lag(__op = 'd') OVER w AS p_del
  FROM d WINDOW w AS (PARTITION BY payment_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR amount IS DISTINCT FROM p_amount OR payment_method IS DISTINCT FROM p_payment_method OR status IS DISTINCT FROM p_status OR created_at IS DISTINCT FROM p_created_at OR (__op = 'd') IS DISTINCT FROM p_del
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY payment_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT md5('payments|' || payment_id) AS id, payment_id, amount, payment_method, status, make_timestamp(created_at) AS created_at,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM v WHERE __op <> 'd'
)
UNION ALL
SELECT 's_positions' AS table_name, count(*) AS rows FROM (
WITH p AS (
  SELECT event_id, msg_offset,
         CAST(round(CAST(CAST(coordinates.latitude AS VARCHAR) AS DECIMAL(38,12)), 10) AS DECIMAL(20,10)) AS latitude,
         CAST(round(CAST(CAST(coordinates.longitude AS VARCHAR) AS DECIMAL(38,12)), 10) AS DECIMAL(20,10)) AS longitude,
         CAST(round(CAST(CAST(speed_kmh AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS speed,
         passengers_estimated,
         CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t
  FROM vehicle_positions
), d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, t ORDER BY msg_offset DESC) AS rn
    FROM p WHERE event_id IS NOT NULL AND t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01')
  WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(latitude) OVER w AS p1, lag(longitude) OVER w AS p2,
         lag(speed) OVER w AS p3, lag(passengers_estimated) OVER w AS p4
  FROM d WINDOW w AS (PARTITION BY event_id ORDER BY t)
), c AS (
  SELECT * FROM l
  WHERE k = 1 OR latitude IS DISTINCT FROM p1 OR longitude IS DISTINCT FROM p2
     OR speed IS DISTINCT FROM p3 OR passengers_estimated IS DISTINCT FROM p4
), v AS (
  SELECT *, lead(t) OVER (PARTITION BY event_id ORDER BY t) AS nxt FROM c
)
SELECT md5('positions|' || event_id) AS id, event_id AS position_event_id, latitude, longitude, speed,
       passengers_estimated, t AS created_at, t AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current
FROM v
)

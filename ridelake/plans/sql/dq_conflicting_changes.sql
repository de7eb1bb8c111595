-- Same key and change time with different content, for DuckDB.
SELECT 'users' AS entity, CAST(user_id AS VARCHAR) AS key_value, epoch_ms(__ts_ms) AS change_time,
       count(DISTINCT (name, email, created_at, city, __op, __table)) AS versions
FROM user_changes GROUP BY user_id, __ts_ms HAVING count(DISTINCT (name, email, created_at, city, __op, __table)) > 1
UNION ALL
SELECT 'routes' AS entity, CAST(route_id AS VARCHAR) AS key_value, epoch_ms(__ts_ms) AS change_time,
       count(DISTINCT (route_number, vehicle_type, base_fare, __op, __table)) AS versions
FROM route_changes GROUP BY route_id, __ts_ms HAVING count(DISTINCT (route_number, vehicle_type, base_fare, __op, __table)) > 1
UNION ALL
SELECT 'vehicles' AS entity, CAST(vehicle_id AS VARCHAR) AS key_value, epoch_ms(__ts_ms) AS change_time,
       count(DISTINCT (route_id, licence_plate, capacity, __op, __table)) AS versions
FROM vehicle_changes GROUP BY vehicle_id, __ts_ms HAVING count(DISTINCT (route_id, licence_plate, capacity, __op, __table)) > 1
UNION ALL
SELECT 'rides' AS entity, ride_id AS key_value, epoch_ms(__ts_ms) AS change_time,
       count(DISTINCT (user_id, route_id, vehicle_id, start_time, end_time, fare_amount, __op, __table)) AS versions
FROM ride_changes GROUP BY ride_id, __ts_ms HAVING count(DISTINCT (user_id, route_id, vehicle_id, start_time, end_time, fare_amount, __op, __table)) > 1
UNION ALL
SELECT 'payments' AS entity, payment_id AS key_value, epoch_ms(__ts_ms) AS change_time,
       count(DISTINCT (ride_id, user_id, amount, payment_method, status, created_at, __op, __table)) AS versions
FROM payment_changes GROUP BY payment_id, __ts_ms HAVING count(DISTINCT (ride_id, user_id, amount, payment_method, status, created_at, __op, __table)) > 1

-- NULL counts per column of every landed table, for DuckDB.
SELECT 'route_changes' AS table_name, 'route_id' AS column_name, count(*) FILTER (WHERE route_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE route_id IS NULL) / count(*) AS null_share FROM route_changes
UNION ALL
SELECT 'route_changes' AS table_name, 'route_number' AS column_name, count(*) FILTER (WHERE route_number IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE route_number IS NULL) / count(*) AS null_share FROM route_changes
UNION ALL
SELECT 'route_changes' AS table_name, 'vehicle_type' AS column_name, count(*) FILTER (WHERE vehicle_type IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE vehicle_type IS NULL) / count(*) AS null_share FROM route_changes
UNION ALL
SELECT 'route_changes' AS table_name, 'base_fare' AS column_name, count(*) FILTER (WHERE base_fare IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE base_fare IS NULL) / count(*) AS null_share FROM route_changes
UNION ALL
SELECT 'route_changes' AS table_name, '__op' AS column_name, count(*) FILTER (WHERE "__op" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__op" IS NULL) / count(*) AS null_share FROM route_changes
UNION ALL
SELECT 'route_changes' AS table_name, '__table' AS column_name, count(*) FILTER (WHERE "__table" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__table" IS NULL) / count(*) AS null_share FROM route_changes
UNION ALL
SELECT 'route_changes' AS table_name, '__ts_ms' AS column_name, count(*) FILTER (WHERE "__ts_ms" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__ts_ms" IS NULL) / count(*) AS null_share FROM route_changes
UNION ALL
SELECT 'route_changes' AS table_name, 'msg_offset' AS column_name, count(*) FILTER (WHERE msg_offset IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE msg_offset IS NULL) / count(*) AS null_share FROM route_changes
UNION ALL
SELECT 'vehicle_changes' AS table_name, 'vehicle_id' AS column_name, count(*) FILTER (WHERE vehicle_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE vehicle_id IS NULL) / count(*) AS null_share FROM vehicle_changes
UNION ALL
SELECT 'vehicle_changes' AS table_name, 'route_id' AS column_name, count(*) FILTER (WHERE route_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE route_id IS NULL) / count(*) AS null_share FROM vehicle_changes
UNION ALL
SELECT 'vehicle_changes' AS table_name, 'licence_plate' AS column_name, count(*) FILTER (WHERE licence_plate IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE licence_plate IS NULL) / count(*) AS null_share FROM vehicle_changes
UNION ALL
SELECT 'vehicle_changes' AS table_name, 'capacity' AS column_name, count(*) FILTER (WHERE capacity IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE capacity IS NULL) / count(*) AS null_share FROM vehicle_changes
UNION ALL
SELECT 'vehicle_changes' AS table_name, '__op' AS column_name, count(*) FILTER (WHERE "__op" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__op" IS NULL) / count(*) AS null_share FROM vehicle_changes
UNION ALL
SELECT 'vehicle_changes' AS table_name, '__table' AS column_name, count(*) FILTER (WHERE "__table" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__table" IS NULL) / count(*) AS null_share FROM vehicle_changes
UNION ALL
SELECT 'vehicle_changes' AS table_name, '__ts_ms' AS column_name, count(*) FILTER (WHERE "__ts_ms" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__ts_ms" IS NULL) / count(*) AS null_share FROM vehicle_changes
UNION ALL
SELECT 'vehicle_changes' AS table_name, 'msg_offset' AS column_name, count(*) FILTER (WHERE msg_offset IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE msg_offset IS NULL) / count(*) AS null_share FROM vehicle_changes
UNION ALL
SELECT 'user_changes' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE user_id IS NULL) / count(*) AS null_share FROM user_changes
UNION ALL
SELECT 'user_changes' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE name IS NULL) / count(*) AS null_share FROM user_changes
UNION ALL
SELECT 'user_changes' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE email IS NULL) / count(*) AS null_share FROM user_changes
UNION ALL
SELECT 'user_changes' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE created_at IS NULL) / count(*) AS null_share FROM user_changes
UNION ALL
SELECT 'user_changes' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE city IS NULL) / count(*) AS null_share FROM user_changes
UNION ALL
SELECT 'user_changes' AS table_name, '__op' AS column_name, count(*) FILTER (WHERE "__op" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__op" IS NULL) / count(*) AS null_share FROM user_changes
UNION ALL
SELECT 'user_changes' AS table_name, '__table' AS column_name, count(*) FILTER (WHERE "__table" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__table" IS NULL) / count(*) AS null_share FROM user_changes
UNION ALL
SELECT 'user_changes' AS table_name, '__ts_ms' AS column_name, count(*) FILTER (WHERE "__ts_ms" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__ts_ms" IS NULL) / count(*) AS null_share FROM user_changes
UNION ALL
SELECT 'user_changes' AS table_name, 'msg_offset' AS column_name, count(*) FILTER (WHERE msg_offset IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE msg_offset IS NULL) / count(*) AS null_share FROM user_changes
UNION ALL
SELECT 'ride_changes' AS table_name, 'ride_id' AS column_name, count(*) FILTER (WHERE ride_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE ride_id IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE user_id IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, 'route_id' AS column_name, count(*) FILTER (WHERE route_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE route_id IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, 'vehicle_id' AS column_name, count(*) FILTER (WHERE vehicle_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE vehicle_id IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE start_time IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, 'end_time' AS column_name, count(*) FILTER (WHERE end_time IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE end_time IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, 'fare_amount' AS column_name, count(*) FILTER (WHERE fare_amount IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE fare_amount IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, '__op' AS column_name, count(*) FILTER (WHERE "__op" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__op" IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, '__table' AS column_name, count(*) FILTER (WHERE "__table" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__table" IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, '__ts_ms' AS column_name, count(*) FILTER (WHERE "__ts_ms" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__ts_ms" IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, 'msg_offset' AS column_name, count(*) FILTER (WHERE msg_offset IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE msg_offset IS NULL) / count(*) AS null_share FROM ride_changes
UNION ALL
SELECT 'payment_changes' AS table_name, 'payment_id' AS column_name, count(*) FILTER (WHERE payment_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE payment_id IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, 'ride_id' AS column_name, count(*) FILTER (WHERE ride_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE ride_id IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE user_id IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE amount IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE payment_method IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE status IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE created_at IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, '__op' AS column_name, count(*) FILTER (WHERE "__op" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__op" IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, '__table' AS column_name, count(*) FILTER (WHERE "__table" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__table" IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, '__ts_ms' AS column_name, count(*) FILTER (WHERE "__ts_ms" IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE "__ts_ms" IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, 'msg_offset' AS column_name, count(*) FILTER (WHERE msg_offset IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE msg_offset IS NULL) / count(*) AS null_share FROM payment_changes
UNION ALL
SELECT 'vehicle_positions' AS table_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE event_id IS NULL) / count(*) AS null_share FROM vehicle_positions
UNION ALL
SELECT 'vehicle_positions' AS table_name, 'vehicle_id' AS column_name, count(*) FILTER (WHERE vehicle_id IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE vehicle_id IS NULL) / count(*) AS null_share FROM vehicle_positions
UNION ALL
SELECT 'vehicle_positions' AS table_name, 'route_number' AS column_name, count(*) FILTER (WHERE route_number IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE route_number IS NULL) / count(*) AS null_share FROM vehicle_positions
UNION ALL
SELECT 'vehicle_positions' AS table_name, 'event_type' AS column_name, count(*) FILTER (WHERE event_type IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE event_type IS NULL) / count(*) AS null_share FROM vehicle_positions
UNION ALL
SELECT 'vehicle_positions' AS table_name, 'coordinates' AS column_name, count(*) FILTER (WHERE coordinates IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE coordinates IS NULL) / count(*) AS null_share FROM vehicle_positions
UNION ALL
SELECT 'vehicle_positions' AS table_name, 'speed_kmh' AS column_name, count(*) FILTER (WHERE speed_kmh IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE speed_kmh IS NULL) / count(*) AS null_share FROM vehicle_positions
UNION ALL
SELECT 'vehicle_positions' AS table_name, 'passengers_estimated' AS column_name, count(*) FILTER (WHERE passengers_estimated IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE passengers_estimated IS NULL) / count(*) AS null_share FROM vehicle_positions
UNION ALL
SELECT 'vehicle_positions' AS table_name, 'msg_offset' AS column_name, count(*) FILTER (WHERE msg_offset IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE msg_offset IS NULL) / count(*) AS null_share FROM vehicle_positions
UNION ALL
SELECT 'vehicle_positions' AS table_name, 'msg_timestamp' AS column_name, count(*) FILTER (WHERE msg_timestamp IS NULL) AS null_rows,
       count(*) AS total_rows, count(*) FILTER (WHERE msg_timestamp IS NULL) / count(*) AS null_share FROM vehicle_positions

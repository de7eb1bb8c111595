-- Rows per entity at each load stage, for DuckDB.
SELECT 'users' AS entity, (SELECT count(*) FROM user_changes) AS landed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, __ts_ms FROM user_changes)) AS distinct_changes,
       (SELECT count(DISTINCT user_id) FROM user_changes) AS keys,
       (SELECT count(*) FROM (SELECT __op, row_number() OVER (PARTITION BY user_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k
                              FROM user_changes) WHERE k = 1 AND __op <> 'd') AS current_keys
UNION ALL
SELECT 'routes' AS entity, (SELECT count(*) FROM route_changes) AS landed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT route_id, __ts_ms FROM route_changes)) AS distinct_changes,
       (SELECT count(DISTINCT route_id) FROM route_changes) AS keys,
       (SELECT count(*) FROM (SELECT __op, row_number() OVER (PARTITION BY route_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k
                              FROM route_changes) WHERE k = 1 AND __op <> 'd') AS current_keys
UNION ALL
SELECT 'vehicles' AS entity, (SELECT count(*) FROM vehicle_changes) AS landed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT vehicle_id, __ts_ms FROM vehicle_changes)) AS distinct_changes,
       (SELECT count(DISTINCT vehicle_id) FROM vehicle_changes) AS keys,
       (SELECT count(*) FROM (SELECT __op, row_number() OVER (PARTITION BY vehicle_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k
                              FROM vehicle_changes) WHERE k = 1 AND __op <> 'd') AS current_keys
UNION ALL
SELECT 'rides' AS entity, (SELECT count(*) FROM ride_changes) AS landed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT ride_id, __ts_ms FROM ride_changes)) AS distinct_changes,
       (SELECT count(DISTINCT ride_id) FROM ride_changes) AS keys,
       (SELECT count(*) FROM (SELECT __op, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k
                              FROM ride_changes) WHERE k = 1 AND __op <> 'd') AS current_keys
UNION ALL
SELECT 'payments' AS entity, (SELECT count(*) FROM payment_changes) AS landed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT payment_id, __ts_ms FROM payment_changes)) AS distinct_changes,
       (SELECT count(DISTINCT payment_id) FROM payment_changes) AS keys,
       (SELECT count(*) FROM (SELECT __op, row_number() OVER (PARTITION BY payment_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k
                              FROM payment_changes) WHERE k = 1 AND __op <> 'd') AS current_keys

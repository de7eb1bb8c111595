-- Foreign-key values that match no row of the referenced table, for DuckDB.
SELECT 'ride_changes.user_id' AS relation, CAST(user_id AS VARCHAR) AS fk_value, count(*) AS rows
FROM ride_changes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_changes WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'ride_changes.route_id' AS relation, CAST(route_id AS VARCHAR) AS fk_value, count(*) AS rows
FROM ride_changes WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM route_changes WHERE route_id IS NOT NULL)
GROUP BY route_id
UNION ALL
SELECT 'ride_changes.vehicle_id' AS relation, CAST(vehicle_id AS VARCHAR) AS fk_value, count(*) AS rows
FROM ride_changes WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_changes WHERE vehicle_id IS NOT NULL)
GROUP BY vehicle_id
UNION ALL
SELECT 'payment_changes.ride_id' AS relation, CAST(ride_id AS VARCHAR) AS fk_value, count(*) AS rows
FROM payment_changes WHERE ride_id IS NOT NULL AND ride_id NOT IN (SELECT ride_id FROM ride_changes WHERE ride_id IS NOT NULL)
GROUP BY ride_id
UNION ALL
SELECT 'payment_changes.user_id' AS relation, CAST(user_id AS VARCHAR) AS fk_value, count(*) AS rows
FROM payment_changes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_changes WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'vehicle_changes.route_id' AS relation, CAST(route_id AS VARCHAR) AS fk_value, count(*) AS rows
FROM vehicle_changes WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM route_changes WHERE route_id IS NOT NULL)
GROUP BY route_id
UNION ALL
SELECT 'vehicle_positions.vehicle_id' AS relation, CAST(vehicle_id AS VARCHAR) AS fk_value, count(*) AS rows
FROM vehicle_positions WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_changes WHERE vehicle_id IS NOT NULL)
GROUP BY vehicle_id

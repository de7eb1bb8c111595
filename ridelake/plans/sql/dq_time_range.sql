-- Missing and out-of-range times per table and column, for DuckDB.
SELECT 'user_changes' AS table_name, 'created_at' AS column_name, count(*) AS checked,
       count(*) FILTER (WHERE created_at IS NULL) AS missing,
       count(*) FILTER (WHERE created_at IS NOT NULL AND (make_timestamp(created_at) < TIMESTAMP '2000-01-01' OR make_timestamp(created_at) >= TIMESTAMP '2030-01-01')) AS out_of_range
FROM user_changes
UNION ALL
SELECT 'user_changes' AS table_name, '__ts_ms' AS column_name, count(*) AS checked,
       count(*) FILTER (WHERE __ts_ms IS NULL) AS missing,
       count(*) FILTER (WHERE __ts_ms IS NOT NULL AND (epoch_ms(__ts_ms) < TIMESTAMP '2000-01-01' OR epoch_ms(__ts_ms) >= TIMESTAMP '2030-01-01')) AS out_of_range
FROM user_changes
UNION ALL
SELECT 'ride_changes' AS table_name, 'start_time' AS column_name, count(*) AS checked,
       count(*) FILTER (WHERE start_time IS NULL) AS missing,
       count(*) FILTER (WHERE start_time IS NOT NULL AND (make_timestamp(start_time) < TIMESTAMP '2000-01-01' OR make_timestamp(start_time) >= TIMESTAMP '2030-01-01')) AS out_of_range
FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, 'end_time' AS column_name, count(*) AS checked,
       count(*) FILTER (WHERE end_time IS NULL) AS missing,
       count(*) FILTER (WHERE end_time IS NOT NULL AND (make_timestamp(end_time) < TIMESTAMP '2000-01-01' OR make_timestamp(end_time) >= TIMESTAMP '2030-01-01')) AS out_of_range
FROM ride_changes
UNION ALL
SELECT 'ride_changes' AS table_name, '__ts_ms' AS column_name, count(*) AS checked,
       count(*) FILTER (WHERE __ts_ms IS NULL) AS missing,
       count(*) FILTER (WHERE __ts_ms IS NOT NULL AND (epoch_ms(__ts_ms) < TIMESTAMP '2000-01-01' OR epoch_ms(__ts_ms) >= TIMESTAMP '2030-01-01')) AS out_of_range
FROM ride_changes
UNION ALL
SELECT 'payment_changes' AS table_name, 'created_at' AS column_name, count(*) AS checked,
       count(*) FILTER (WHERE created_at IS NULL) AS missing,
       count(*) FILTER (WHERE created_at IS NOT NULL AND (make_timestamp(created_at) < TIMESTAMP '2000-01-01' OR make_timestamp(created_at) >= TIMESTAMP '2030-01-01')) AS out_of_range
FROM payment_changes
UNION ALL
SELECT 'payment_changes' AS table_name, '__ts_ms' AS column_name, count(*) AS checked,
       count(*) FILTER (WHERE __ts_ms IS NULL) AS missing,
       count(*) FILTER (WHERE __ts_ms IS NOT NULL AND (epoch_ms(__ts_ms) < TIMESTAMP '2000-01-01' OR epoch_ms(__ts_ms) >= TIMESTAMP '2030-01-01')) AS out_of_range
FROM payment_changes
UNION ALL
SELECT 'vehicle_positions' AS table_name, 'event_type' AS column_name, count(*) AS checked,
       count(*) FILTER (WHERE t IS NULL) AS missing,
       count(*) FILTER (WHERE t IS NOT NULL AND (t < TIMESTAMP '2000-01-01' OR t >= TIMESTAMP '2030-01-01')) AS out_of_range
FROM (SELECT CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions)

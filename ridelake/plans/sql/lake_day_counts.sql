-- Landed rows per entity and day partition, for DuckDB.
SELECT 'rides' AS entity, CAST(epoch_ms(__ts_ms) AS DATE) AS day, count(*) AS rows,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM ride_changes GROUP BY 2
UNION ALL
SELECT 'payments', CAST(epoch_ms(__ts_ms) AS DATE), count(*), min(msg_offset), max(msg_offset)
FROM payment_changes GROUP BY 2
UNION ALL
SELECT 'positions', CAST(t AS DATE), count(*), min(msg_offset), max(msg_offset)
FROM (SELECT msg_offset, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions) GROUP BY 2

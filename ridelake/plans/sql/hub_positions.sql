-- Hub of GPS events: loadable event ids and first event time, for DuckDB.
WITH k AS (
  SELECT event_id, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions
)
SELECT md5('positions|' || event_id) AS id, event_id AS position_event_id, min(t) AS load_date,
       'transit-gps' AS load_source
FROM k WHERE event_id IS NOT NULL AND t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01'
GROUP BY event_id

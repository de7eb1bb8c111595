-- Distinct events and mean speed per route number and five-minute window, for DuckDB.
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions WHERE event_id IS NOT NULL AND route_number IS NOT NULL
), e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) AS k FROM p WHERE t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01')
  WHERE k = 1
)
SELECT time_bucket(INTERVAL 5 MINUTE, t, TIMESTAMP '1970-01-01') AS window_start, route_number,
       count(*) AS events, avg(speed_kmh) AS avg_speed_kmh
FROM e GROUP BY 1, 2

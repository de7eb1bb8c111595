-- Operating segments of each vehicle split at silences over ten minutes, for DuckDB.
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL
), e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) AS k FROM p WHERE t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01')
  WHERE k = 1
), l AS (
  SELECT *, lag(t) OVER (PARTITION BY vehicle_id ORDER BY t, event_id) AS pt FROM e
), s AS (
  SELECT *, CASE WHEN pt IS NULL OR (epoch_us(t) - epoch_us(pt)) / 1e6 > 600 THEN t END AS st FROM l
), g AS (
  SELECT *, max(st) OVER (PARTITION BY vehicle_id ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS seg
  FROM s
)
SELECT vehicle_id, seg AS segment_start, max(t) AS segment_end, count(*) AS events,
       avg(speed_kmh) AS avg_speed_kmh, max(passengers_estimated) AS max_passengers
FROM g GROUP BY vehicle_id, seg

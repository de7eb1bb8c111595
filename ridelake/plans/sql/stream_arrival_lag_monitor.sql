-- GPS delivery delay per arrival hour, for DuckDB.
WITH p AS (
  SELECT msg_timestamp, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions
), r AS (
  SELECT date_trunc('hour', msg_timestamp AT TIME ZONE 'UTC') AS arrival_hour,
         (epoch_us(msg_timestamp) - epoch_us(t)) / 1e6 AS lag_sec
  FROM p WHERE t IS NOT NULL
)
SELECT arrival_hour, count(*) AS events, count(*) FILTER (WHERE lag_sec > 300) AS late_events,
       max(lag_sec) AS max_lag_sec, count(*) FILTER (WHERE lag_sec < 0) AS negative_lag_events
FROM r GROUP BY arrival_hour

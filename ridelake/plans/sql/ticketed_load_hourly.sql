-- Estimated passengers and riders with a ride at that moment, per vehicle and hour, for DuckDB.
WITH rides AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k FROM ride_changes)
  WHERE k = 1 AND __op <> 'd'
), p AS (
  SELECT event_id, vehicle_id, msg_offset, passengers_estimated,
         CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t
  FROM vehicle_positions
), events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) AS k FROM p
    WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL AND passengers_estimated IS NOT NULL
      AND t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01')
  WHERE k = 1
), boarded AS (
  SELECT e.event_id, count(r.ride_id) AS ticketed
  FROM events e LEFT JOIN rides r ON r.vehicle_id = e.vehicle_id AND make_timestamp(r.start_time) <= e.t AND e.t < make_timestamp(r.end_time)
  GROUP BY 1
)
SELECT date_trunc('hour', e.t) AS hour_ts, e.vehicle_id, count(*) AS events, sum(e.passengers_estimated) AS passengers,
       sum(b.ticketed) AS ticketed, sum(b.ticketed) / nullif(sum(e.passengers_estimated), 0) AS ticketed_share
FROM events e JOIN boarded b ON b.event_id = e.event_id GROUP BY 1, 2

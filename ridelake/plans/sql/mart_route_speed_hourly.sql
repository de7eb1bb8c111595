-- Speed mart straight from the GPS log and change logs (no vault), for DuckDB.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_matches(event_type,
           '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$')
         THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ)
                       AT TIME ZONE 'UTC' AS TIMESTAMP) END AS event_time
  FROM vehicle_positions
), events AS (
  SELECT event_id, vehicle_id, event_time,
         CAST(round(CAST(CAST(speed_kmh AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS speed, passengers_estimated
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                     ORDER BY event_time DESC, msg_offset DESC) AS k
        FROM p
        WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL
          AND event_time >= TIMESTAMP '2000-01-01' AND event_time < TIMESTAMP '2030-01-01')
  WHERE k = 1
), vc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM vehicle_changes) WHERE rn = 1
), vehicle_route AS (
  SELECT vehicle_id, route_id FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY __ts_ms DESC) AS k
    FROM vc WHERE __op <> 'd') WHERE k = 1 AND route_id IS NOT NULL
), facts AS (
  SELECT e.*, r.route_id, date_trunc('hour', e.event_time) AS hour_ts
  FROM events e JOIN vehicle_route r USING (vehicle_id)
), rtc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM route_changes) WHERE rn = 1
), rtl AS (
  SELECT *, row_number() OVER w AS k, lag(route_number) OVER w AS p_num,
         lag(vehicle_type) OVER w AS p_type, lag(base_fare) OVER w AS p_fare,
         lag(__op = 'd') OVER w AS p_del
  FROM rtc WINDOW w AS (PARTITION BY route_id ORDER BY __ts_ms)
), rtk AS (
  SELECT * FROM rtl
  WHERE k = 1 OR route_number IS DISTINCT FROM p_num OR vehicle_type IS DISTINCT FROM p_type
     OR base_fare IS DISTINCT FROM p_fare OR (__op = 'd') IS DISTINCT FROM p_del
), route_versions AS (
  SELECT * FROM (
    SELECT route_id, route_number, vehicle_type, __op, epoch_ms(__ts_ms) AS vf,
           epoch_ms(lead(__ts_ms) OVER (PARTITION BY route_id ORDER BY __ts_ms)) AS vt
    FROM rtk) WHERE __op <> 'd'
)
SELECT f.hour_ts, f.route_id, v.route_number, v.vehicle_type,
       count(*) AS events_cnt,
       count(DISTINCT f.vehicle_id) AS active_vehicles_cnt,
       CAST(sum(f.speed) AS DOUBLE) / count(f.speed) AS avg_speed,
       quantile_cont(CAST(f.speed AS DOUBLE), 0.5) AS p50_speed,
       quantile_cont(CAST(f.speed AS DOUBLE), 0.95) AS p95_speed,
       avg(f.passengers_estimated) AS avg_passengers_estimated
FROM facts f
LEFT JOIN route_versions v
  ON v.route_id = f.route_id AND v.vf <= f.hour_ts AND (v.vt IS NULL OR f.hour_ts < v.vt)
GROUP BY f.hour_ts, f.route_id, v.route_number, v.vehicle_type

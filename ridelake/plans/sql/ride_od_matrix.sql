-- Rides between areas, by the last fix of the ride's vehicle in the 900 seconds before start and end, for DuckDB.
WITH rides AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC, msg_offset DESC) AS k FROM ride_changes)
  WHERE k = 1 AND __op <> 'd'
), p AS (
  SELECT vehicle_id, msg_offset, coordinates.latitude AS lat, coordinates.longitude AS lon,
         CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t
  FROM vehicle_positions
), fixes AS (
  SELECT * FROM p WHERE vehicle_id IS NOT NULL AND t IS NOT NULL AND lat BETWEEN -90 AND 90
    AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
), asks AS (
  SELECT ride_id, vehicle_id, make_timestamp(start_time) AS t, 'from' AS side FROM rides
  UNION ALL SELECT ride_id, vehicle_id, make_timestamp(end_time), 'to' FROM rides
), seen AS (
  SELECT a.ride_id, a.side, max_by(struct_pack(lat := f.lat, lon := f.lon), struct_pack(t := f.t, o := f.msg_offset)) AS place
  FROM asks a JOIN fixes f ON f.vehicle_id = a.vehicle_id AND f.t <= a.t AND f.t >= a.t - INTERVAL 900 SECOND
  GROUP BY 1, 2
)
SELECT CAST(floor(CAST(round(CAST(CAST(a.place.lat AS VARCHAR) AS DECIMAL(38,12)), 10) AS DECIMAL(20,10)) * 20) * 0.05 AS DECIMAL(5,2)) AS from_lat, CAST(floor(CAST(round(CAST(CAST(a.place.lon AS VARCHAR) AS DECIMAL(38,12)), 10) AS DECIMAL(20,10)) * 20) * 0.05 AS DECIMAL(5,2)) AS from_lon,
       CAST(floor(CAST(round(CAST(CAST(b.place.lat AS VARCHAR) AS DECIMAL(38,12)), 10) AS DECIMAL(20,10)) * 20) * 0.05 AS DECIMAL(5,2)) AS to_lat, CAST(floor(CAST(round(CAST(CAST(b.place.lon AS VARCHAR) AS DECIMAL(38,12)), 10) AS DECIMAL(20,10)) * 20) * 0.05 AS DECIMAL(5,2)) AS to_lon,
       count(*) AS rides, count(DISTINCT r.user_id) AS riders
FROM rides r LEFT JOIN seen a ON a.ride_id = r.ride_id AND a.side = 'from'
LEFT JOIN seen b ON b.ride_id = r.ride_id AND b.side = 'to'
GROUP BY 1, 2, 3, 4

SELECT ride_id, make_timestamp(__ts_ms * 1000) AS change_time,
       CAST(row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms) AS INT) AS seq,
       __op AS op, user_id, route_id, vehicle_id,
       make_timestamp(start_time) AS start_time, make_timestamp(end_time) AS end_time,
       fare_amount, msg_offset
FROM (SELECT * FROM ride_changes
      QUALIFY row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) = 1)

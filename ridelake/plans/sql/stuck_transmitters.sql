-- Vehicles that resend earlier events, for DuckDB.
SELECT vehicle_id, count(DISTINCT msg_offset) AS rows, count(DISTINCT event_id) AS events,
       count(DISTINCT msg_offset) - count(DISTINCT event_id) AS resends,
       (count(DISTINCT msg_offset) - count(DISTINCT event_id)) / count(DISTINCT msg_offset) AS resend_share
FROM vehicle_positions WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY vehicle_id HAVING count(DISTINCT msg_offset) > count(DISTINCT event_id)

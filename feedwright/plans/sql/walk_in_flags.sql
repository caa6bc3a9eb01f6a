-- 1 when booked less than 300 whole seconds before the start (or after it).
SELECT appointment_id,
       CASE WHEN floor(epoch(scheduled_start)) - floor(epoch(created_at)) < 300 THEN 1 ELSE 0 END AS walk_in_flag
FROM appointments

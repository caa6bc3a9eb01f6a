-- Booking channel groups, case-insensitive, no trimming.
SELECT appointment_id,
       CASE WHEN upper(channel) IN ('STORE', 'IN-STORE') THEN 'IN-STORE'
            WHEN upper(channel) IN ('ONLINE', 'ONLINE MOBILE') THEN 'DIGITAL'
            WHEN upper(channel) = 'SRC' THEN 'SRC' ELSE 'OTHER' END AS channel_group
FROM appointments

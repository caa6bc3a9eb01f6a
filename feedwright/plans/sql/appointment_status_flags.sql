-- Cancelled and no-show flags per appointment with an existing work order.
SELECT a.appointment_id,
       CASE WHEN upper(a.status) = 'CANCELED' THEN 1 ELSE 0 END AS cancelled_flag,
       CASE WHEN upper(a.status) = 'CANCELED' OR upper(w.cancellation_reason) = 'NO-SHOW' THEN 1 ELSE 0 END AS no_show_flag
FROM appointments a JOIN work_orders w ON w.work_order_id = a.work_order_id

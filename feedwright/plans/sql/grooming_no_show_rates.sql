-- No-show rate per store and UTC month of the scheduled start.
WITH b AS (
  SELECT o.store_nbr, CAST(date_trunc('month', timezone('UTC', a.scheduled_start)) AS DATE) AS month,
         CASE WHEN upper(a.status) = 'CANCELED' OR upper(w.cancellation_reason) = 'NO-SHOW' THEN 1 ELSE 0 END AS no_show
  FROM appointments a JOIN work_orders w ON w.work_order_id = a.work_order_id JOIN service_orders o ON o.order_id = w.order_id
)
SELECT store_nbr, month, count(*) AS appointments, CAST(sum(no_show) AS BIGINT) AS no_shows,
       CAST(sum(no_show) AS DOUBLE) / count(*) AS no_show_rate
FROM b GROUP BY store_nbr, month

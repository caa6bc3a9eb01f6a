-- Share of walk-in appointments per store.
WITH b AS (
  SELECT o.store_nbr,
         CASE WHEN floor(epoch(a.scheduled_start)) - floor(epoch(a.created_at)) < 300 THEN 1 ELSE 0 END AS walk_in
  FROM appointments a JOIN work_orders w ON w.work_order_id = a.work_order_id JOIN service_orders o ON o.order_id = w.order_id
)
SELECT store_nbr, count(*) AS appointments, CAST(sum(walk_in) AS BIGINT) AS walk_ins,
       CAST(sum(walk_in) AS DOUBLE) / count(*) AS walk_in_share
FROM b GROUP BY store_nbr

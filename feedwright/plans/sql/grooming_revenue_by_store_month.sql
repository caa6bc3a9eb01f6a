-- Revenue of current service lines per store and UTC month of line creation.
WITH kept AS (
  SELECT o.* FROM order_lines o
  WHERE o.work_order_id IS NOT NULL AND o.product_id IS NOT NULL AND (
    NOT EXISTS (SELECT 1 FROM order_lines x WHERE x.work_order_id = o.work_order_id AND x.product_id = o.product_id
                AND x.line_id <> o.line_id)
    OR (o.created_at IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM order_lines x WHERE x.work_order_id = o.work_order_id AND x.product_id = o.product_id
          AND x.line_id <> o.line_id AND x.created_at IS NOT NULL AND x.created_at >= o.created_at)))
)
SELECT o.store_nbr, CAST(date_trunc('month', timezone('UTC', k.created_at)) AS DATE) AS month, count(*) AS lines,
       CAST(sum(COALESCE(k.total_price, k.quantity * k.unit_price)) AS DECIMAL(38,2)) AS revenue
FROM kept k JOIN work_orders w ON w.work_order_id = k.work_order_id JOIN service_orders o ON o.order_id = w.order_id
GROUP BY ALL

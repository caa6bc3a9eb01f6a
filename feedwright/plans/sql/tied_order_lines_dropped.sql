-- Order-line groups from which the newest-untied rule keeps no line.
WITH kept AS (
  SELECT o.* FROM order_lines o
  WHERE o.work_order_id IS NOT NULL AND o.product_id IS NOT NULL AND (
    NOT EXISTS (SELECT 1 FROM order_lines x WHERE x.work_order_id = o.work_order_id AND x.product_id = o.product_id
                AND x.line_id <> o.line_id)
    OR (o.created_at IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM order_lines x WHERE x.work_order_id = o.work_order_id AND x.product_id = o.product_id
          AND x.line_id <> o.line_id AND x.created_at IS NOT NULL AND x.created_at >= o.created_at)))
)
SELECT g.work_order_id, g.product_id, CAST(count(*) AS BIGINT) AS lines, timezone('UTC', max(g.created_at)) AS newest_created_at
FROM order_lines g
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.work_order_id = g.work_order_id AND k.product_id IS NOT DISTINCT FROM g.product_id)
GROUP BY g.work_order_id, g.product_id

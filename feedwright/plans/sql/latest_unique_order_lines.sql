-- Newest line per work order and product, kept only when no other line ties it.
SELECT o.* REPLACE (timezone('UTC', o.created_at) AS created_at) FROM order_lines o
  WHERE o.work_order_id IS NOT NULL AND o.product_id IS NOT NULL AND (
    NOT EXISTS (SELECT 1 FROM order_lines x WHERE x.work_order_id = o.work_order_id AND x.product_id = o.product_id
                AND x.line_id <> o.line_id)
    OR (o.created_at IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM order_lines x WHERE x.work_order_id = o.work_order_id AND x.product_id = o.product_id
          AND x.line_id <> o.line_id AND x.created_at IS NOT NULL AND x.created_at >= o.created_at)))

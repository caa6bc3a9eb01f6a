-- April 2020 appointments with no booking row, with the first missing link.
WITH kept AS (
  SELECT o.* FROM order_lines o
  WHERE o.work_order_id IS NOT NULL AND o.product_id IS NOT NULL AND (
    NOT EXISTS (SELECT 1 FROM order_lines x WHERE x.work_order_id = o.work_order_id AND x.product_id = o.product_id
                AND x.line_id <> o.line_id)
    OR (o.created_at IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM order_lines x WHERE x.work_order_id = o.work_order_id AND x.product_id = o.product_id
          AND x.line_id <> o.line_id AND x.created_at IS NOT NULL AND x.created_at >= o.created_at)))
),
a AS (
  SELECT * FROM appointments
  WHERE updated_at >= TIMESTAMPTZ '2020-04-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2020-05-01 00:00:00+00'
),
r AS (
  SELECT a.appointment_id,
         CASE WHEN a.person_id IS NULL OR a.person_id NOT IN (SELECT person_id FROM shoppers WHERE person_id IS NOT NULL) THEN 'no_customer'
              WHEN w.work_order_id IS NULL THEN 'no_work_order'
              WHEN o.order_id IS NULL THEN 'no_service_order'
              WHEN w.pet_id IS NULL THEN 'no_pet'
              WHEN NOT EXISTS (SELECT 1 FROM kept k WHERE k.work_order_id = w.work_order_id) THEN 'no_order_line'
              WHEN NOT EXISTS (SELECT 1 FROM kept k JOIN products p ON p.product_id = k.product_id
                               WHERE k.work_order_id = w.work_order_id) THEN 'no_product' END AS reason
  FROM a LEFT JOIN work_orders w ON w.work_order_id = a.work_order_id
  LEFT JOIN service_orders o ON o.order_id = w.order_id
)
SELECT appointment_id, reason FROM r WHERE reason IS NOT NULL

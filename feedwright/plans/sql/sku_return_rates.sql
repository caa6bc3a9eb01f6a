-- Units sold, units returned and return rate per SKU over current till rows.
WITH cur AS (
  SELECT t.* FROM till_lines t
  WHERE NOT EXISTS (
    SELECT 1 FROM till_lines u
    WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id AND u.product_id IS NOT DISTINCT FROM t.product_id
      AND u.loaded_at IS NOT DISTINCT FROM t.loaded_at AND u.updated_at IS NOT NULL
      AND (t.updated_at IS NULL OR u.updated_at > t.updated_at))
), s AS (
  SELECT p.sku, CAST(COALESCE(sum(c.sales_qty), 0) AS BIGINT) AS units_sold, CAST(COALESCE(sum(c.return_qty), 0) AS BIGINT) AS units_returned
  FROM cur c JOIN products p ON p.product_id = c.product_id WHERE p.sku IS NOT NULL GROUP BY p.sku
)
SELECT sku, units_sold, units_returned,
       CASE WHEN units_sold = 0 THEN NULL ELSE CAST(units_returned AS DOUBLE) / units_sold END AS return_rate
FROM s

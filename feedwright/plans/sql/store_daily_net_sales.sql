-- Per site and business day over current till rows: lines, net sales, net units.
WITH cur AS (
  SELECT t.* FROM till_lines t
  WHERE NOT EXISTS (
    SELECT 1 FROM till_lines u
    WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id AND u.product_id IS NOT DISTINCT FROM t.product_id
      AND u.loaded_at IS NOT DISTINCT FROM t.loaded_at AND u.updated_at IS NOT NULL
      AND (t.updated_at IS NULL OR u.updated_at > t.updated_at))
)
SELECT location_id, business_day, count(*) AS lines, CAST(sum(net_sales_amt) AS DECIMAL(28,2)) AS net_sales,
       CAST(COALESCE(sum(sales_qty), 0) - COALESCE(sum(return_qty), 0) AS BIGINT) AS units
FROM cur GROUP BY location_id, business_day

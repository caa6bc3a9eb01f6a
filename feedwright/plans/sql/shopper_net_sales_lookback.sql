-- Per customer over current till rows with business day in [2021-01-01 - 90 days, 2021-01-01).
WITH cur AS (
  SELECT t.* FROM till_lines t
  WHERE NOT EXISTS (
    SELECT 1 FROM till_lines u
    WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id AND u.product_id IS NOT DISTINCT FROM t.product_id
      AND u.loaded_at IS NOT DISTINCT FROM t.loaded_at AND u.updated_at IS NOT NULL
      AND (t.updated_at IS NULL OR u.updated_at > t.updated_at))
)
SELECT customer_id, count(DISTINCT transaction_id) AS transactions, count(*) AS lines,
       CAST(sum(net_sales_amt) AS DECIMAL(28,2)) AS net_sales
FROM cur
WHERE customer_id IS NOT NULL AND business_day >= CAST(DATE '2021-01-01' - INTERVAL 90 DAY AS DATE) AND business_day < DATE '2021-01-01'
GROUP BY customer_id

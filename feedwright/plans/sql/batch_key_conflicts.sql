-- Upsert keys repeated within the March 2020 batch, with copies and whether all copies are equal.
WITH b AS (
  SELECT t.transaction_id AS TransactionHeaderId, p.sku AS SKU, t.*, s.site_nbr
  FROM till_lines t JOIN products p ON p.product_id = t.product_id JOIN stores s ON s.location_id = t.location_id
  WHERE t.updated_at >= TIMESTAMPTZ '2020-03-01 00:00:00+00' AND t.updated_at < TIMESTAMPTZ '2020-04-01 00:00:00+00'
    AND t.transaction_id IS NOT NULL
    AND t.business_day >= CAST(DATE '2020-04-01' - INTERVAL 90 DAY AS DATE)
), rows AS (
  SELECT TransactionHeaderId, SKU, business_day, customer_id, site_nbr, redemption_id, sales_amt, sales_qty, return_amt,
         return_qty, discount_amt, discount_qty, discount_return_amt, discount_return_qty, clearance_amt, clearance_qty,
         clearance_return_amt, clearance_return_qty, coupon_amt, coupon_qty, net_sales_amt, net_margin_amt, exchange_rate,
         loaded_at, updated_at, count(*) AS n
  FROM b WHERE SKU IS NOT NULL
  GROUP BY ALL
)
SELECT TransactionHeaderId, SKU, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM rows GROUP BY TransactionHeaderId, SKU HAVING sum(n) >= 2

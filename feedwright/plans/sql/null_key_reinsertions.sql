-- March 2020 batch rows whose SKU is NULL.
SELECT t.transaction_id AS TransactionHeaderId, t.business_day AS TransactionDttm, s.site_nbr AS StoreNbr,
       t.net_sales_amt AS NetSalesAmount, t.product_id
FROM till_lines t JOIN products p ON p.product_id = t.product_id JOIN stores s ON s.location_id = t.location_id
WHERE t.updated_at >= TIMESTAMPTZ '2020-03-01 00:00:00+00' AND t.updated_at < TIMESTAMPTZ '2020-04-01 00:00:00+00'
  AND t.transaction_id IS NOT NULL
  AND t.business_day >= CAST(DATE '2020-04-01' - INTERVAL 90 DAY AS DATE)
  AND p.sku IS NULL

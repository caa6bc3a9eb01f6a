-- The transaction details batch of March 2020, stamped 2020-04-01 06:00:00.
SELECT t.transaction_id AS TransactionHeaderId, t.business_day AS TransactionDttm, t.customer_id AS EID,
       p.sku AS SKU, s.site_nbr AS StoreNbr, t.redemption_id AS LoyaltyRedemptionId,
       t.sales_amt AS SalesAmount, t.sales_qty AS SalesQuantity, t.return_amt AS ReturnAmount, t.return_qty AS ReturnQuantity,
       t.discount_amt AS DiscountAmount, t.discount_qty AS DiscountQuantity,
       t.discount_return_amt AS DiscountReturnAmount, t.discount_return_qty AS DiscountReturnQuantity,
       t.clearance_amt AS ClearenceAmount, t.clearance_qty AS ClearenceQuantity,
       t.clearance_return_amt AS ClearenceReturnAmount, t.clearance_return_qty AS ClearenceReturnQuantity,
       t.coupon_amt AS CouponAmount, t.coupon_qty AS CouponQuantity,
       t.net_sales_amt AS NetSalesAmount, t.net_margin_amt AS NetMarginAmount, t.exchange_rate AS ExchangeRatePCT,
       timezone('UTC', t.loaded_at) AS CreateDttm, timezone('UTC', t.updated_at) AS UpdateDttm, '2020-04-01 06:00:00' AS file_dt_tm
FROM till_lines t JOIN products p ON p.product_id = t.product_id JOIN stores s ON s.location_id = t.location_id
WHERE t.updated_at >= TIMESTAMPTZ '2020-03-01 00:00:00+00' AND t.updated_at < TIMESTAMPTZ '2020-04-01 00:00:00+00'
  AND t.transaction_id IS NOT NULL
  AND t.business_day >= CAST(DATE '2020-04-01' - INTERVAL 90 DAY AS DATE)

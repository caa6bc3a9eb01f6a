-- The March 2020 batch as the export file reads back: plain text forms, '' for NULL.
WITH b AS (
  SELECT t.*, p.sku, s.site_nbr
  FROM till_lines t JOIN products p ON p.product_id = t.product_id JOIN stores s ON s.location_id = t.location_id
  WHERE t.updated_at >= TIMESTAMPTZ '2020-03-01 00:00:00+00' AND t.updated_at < TIMESTAMPTZ '2020-04-01 00:00:00+00'
    AND t.transaction_id IS NOT NULL
    AND t.business_day >= CAST(DATE '2020-04-01' - INTERVAL 90 DAY AS DATE)
)
SELECT COALESCE(CAST(transaction_id AS VARCHAR), '') AS TransactionHeaderId,
       COALESCE(strftime(business_day, '%Y-%m-%d'), '') AS TransactionDttm,
       COALESCE(CAST(customer_id AS VARCHAR), '') AS EID,
       COALESCE(CAST(sku AS VARCHAR), '') AS SKU,
       COALESCE(CAST(site_nbr AS VARCHAR), '') AS StoreNbr,
       COALESCE(trim(redemption_id), '') AS LoyaltyRedemptionId,
       COALESCE(CAST(sales_amt AS VARCHAR), '') AS SalesAmount, COALESCE(CAST(sales_qty AS VARCHAR), '') AS SalesQuantity,
       COALESCE(CAST(return_amt AS VARCHAR), '') AS ReturnAmount, COALESCE(CAST(return_qty AS VARCHAR), '') AS ReturnQuantity,
       COALESCE(CAST(discount_amt AS VARCHAR), '') AS DiscountAmount, COALESCE(CAST(discount_qty AS VARCHAR), '') AS DiscountQuantity,
       COALESCE(CAST(discount_return_amt AS VARCHAR), '') AS DiscountReturnAmount,
       COALESCE(CAST(discount_return_qty AS VARCHAR), '') AS DiscountReturnQuantity,
       COALESCE(CAST(clearance_amt AS VARCHAR), '') AS ClearenceAmount, COALESCE(CAST(clearance_qty AS VARCHAR), '') AS ClearenceQuantity,
       COALESCE(CAST(clearance_return_amt AS VARCHAR), '') AS ClearenceReturnAmount,
       COALESCE(CAST(clearance_return_qty AS VARCHAR), '') AS ClearenceReturnQuantity,
       COALESCE(CAST(coupon_amt AS VARCHAR), '') AS CouponAmount, COALESCE(CAST(coupon_qty AS VARCHAR), '') AS CouponQuantity,
       COALESCE(CAST(net_sales_amt AS VARCHAR), '') AS NetSalesAmount, COALESCE(CAST(net_margin_amt AS VARCHAR), '') AS NetMarginAmount,
       COALESCE(CAST(exchange_rate AS VARCHAR), '') AS ExchangeRatePCT,
       COALESCE(strftime(timezone('UTC', loaded_at), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '') AS CreateDttm,
       COALESCE(strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '') AS UpdateDttm
FROM b

-- Every till line with SKU and store number; lines missing a master drop out.
SELECT t.transaction_id, t.business_day, t.customer_id, t.product_id, t.location_id, t.net_sales_amt, p.sku, s.site_nbr
FROM till_lines t JOIN products p ON p.product_id = t.product_id JOIN stores s ON s.location_id = t.location_id

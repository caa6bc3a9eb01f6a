-- Till rows failing validation, with the first failing check.
SELECT t.transaction_id, t.product_id, t.location_id, t.business_day,
       CASE WHEN t.transaction_id IS NULL THEN 'no_transaction_id'
            WHEN t.updated_at IS NULL THEN 'no_update_time'
            WHEN t.product_id IS NULL OR t.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN t.location_id NOT IN (SELECT location_id FROM stores) THEN 'unknown_store' END AS reason
FROM till_lines t
WHERE t.transaction_id IS NULL OR t.updated_at IS NULL OR t.product_id IS NULL
   OR t.product_id NOT IN (SELECT product_id FROM products) OR t.location_id NOT IN (SELECT location_id FROM stores)

-- Primary service '1', add-on '0', anything else ''.
SELECT product_id, CASE WHEN class_id IN (812, 813) THEN '1' WHEN class_id = 811 THEN '0' ELSE '' END AS primary_flag
FROM products

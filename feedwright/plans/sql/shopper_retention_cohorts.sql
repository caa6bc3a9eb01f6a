-- Customers who return so many months after their first purchase, by the month of that purchase.
WITH cur AS (
  SELECT t.* FROM till_lines t
  WHERE NOT EXISTS (
    SELECT 1 FROM till_lines u
    WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id AND u.product_id IS NOT DISTINCT FROM t.product_id
      AND u.loaded_at IS NOT DISTINCT FROM t.loaded_at AND u.updated_at IS NOT NULL
      AND (t.updated_at IS NULL OR u.updated_at > t.updated_at))
), visit AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', business_day) AS DATE) AS month FROM cur
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE member_descriptor = 'House Account')
), first_visit AS (SELECT customer_id, min(month) AS cohort_month FROM visit GROUP BY customer_id),
size AS (SELECT cohort_month, count(*) AS n FROM first_visit GROUP BY cohort_month)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, v.month) AS INTEGER) AS months_since, count(*) AS customers,
       CAST(count(*) AS DOUBLE) / any_value(s.n) AS retention
FROM visit v JOIN first_visit f USING (customer_id) JOIN size s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2

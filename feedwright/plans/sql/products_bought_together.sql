-- Pairs of products that share a basket, with the lift over chance.
WITH cur AS (
  SELECT t.* FROM till_lines t
  WHERE NOT EXISTS (
    SELECT 1 FROM till_lines u
    WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id AND u.product_id IS NOT DISTINCT FROM t.product_id
      AND u.loaded_at IS NOT DISTINCT FROM t.loaded_at AND u.updated_at IS NOT NULL
      AND (t.updated_at IS NULL OR u.updated_at > t.updated_at))
), basket AS (SELECT DISTINCT transaction_id, product_id FROM cur WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
total AS (SELECT count(DISTINCT transaction_id) AS n FROM basket),
having_it AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pair AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets
  FROM basket a JOIN basket b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id
)
SELECT p.product_id, p.other_product_id, p.baskets, CAST(p.baskets * t.n AS DOUBLE) / (a.n * b.n) AS lift
FROM pair p CROSS JOIN total t JOIN having_it a ON a.product_id = p.product_id JOIN having_it b ON b.product_id = p.other_product_id

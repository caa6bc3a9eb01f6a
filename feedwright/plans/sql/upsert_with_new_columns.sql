-- Pre-2020 channels (legacy) after upserting 2020's single-version channel and descriptor per customer.
WITH t AS (
  SELECT DISTINCT customer_id, registration_channel, 'L' AS legacy_flag
  FROM shoppers WHERE updated_at < TIMESTAMPTZ '2020-01-01 00:00:00+00'
), b0 AS (
  SELECT DISTINCT customer_id, registration_channel, member_descriptor FROM shoppers
  WHERE updated_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'
), b AS (
  SELECT * FROM b0 WHERE customer_id IN (SELECT customer_id FROM b0 GROUP BY customer_id HAVING count(*) = 1)
)
SELECT t.customer_id, b.registration_channel, t.legacy_flag, b.member_descriptor FROM t JOIN b USING (customer_id)
UNION ALL
SELECT customer_id, registration_channel, legacy_flag, CAST(NULL AS VARCHAR) FROM t WHERE customer_id NOT IN (SELECT customer_id FROM b)
UNION ALL
SELECT customer_id, registration_channel, CAST(NULL AS VARCHAR), member_descriptor FROM b WHERE customer_id NOT IN (SELECT customer_id FROM t)

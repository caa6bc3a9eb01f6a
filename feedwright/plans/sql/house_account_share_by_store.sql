-- Per site over current till rows: lines, house account lines, lines without customer, identified share.
WITH cur AS (
  SELECT t.* FROM till_lines t
  WHERE NOT EXISTS (
    SELECT 1 FROM till_lines u
    WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id AND u.product_id IS NOT DISTINCT FROM t.product_id
      AND u.loaded_at IS NOT DISTINCT FROM t.loaded_at AND u.updated_at IS NOT NULL
      AND (t.updated_at IS NULL OR u.updated_at > t.updated_at))
), house AS (SELECT DISTINCT customer_id FROM shoppers WHERE member_descriptor = 'House Account'),
per AS (
  SELECT location_id, count(*) AS lines,
         count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM house)) AS house_lines,
         count(*) FILTER (WHERE customer_id IS NULL) AS anonymous_lines
  FROM cur GROUP BY location_id
)
SELECT location_id, lines, house_lines, anonymous_lines,
       CAST(lines - house_lines - anonymous_lines AS DOUBLE) / lines AS identified_share
FROM per

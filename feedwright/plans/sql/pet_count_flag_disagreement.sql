-- Customers whose loyalty pet count differs from the active survivors of their pet profile rows.
WITH links AS (SELECT DISTINCT customer_id, pet_id FROM pet_owners),
m AS (
  SELECT l.customer_id, p.pet_id, p.updated_at,
         CASE WHEN p.pet_name IS NULL OR NOT regexp_matches(p.pet_name, '[a-zA-Z0-9]') THEN 'BLANK'
              ELSE upper(regexp_replace(p.pet_name, '[^a-zA-Z0-9] ', '', 'g')) END AS name_key,
         COALESCE(p.species, '') AS species_text,
         COALESCE(regexp_replace(p.breed, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS breed_text
  FROM links l JOIN pets p ON p.pet_id = l.pet_id
),
survivors AS (
  SELECT customer_id, pet_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, name_key, species_text, breed_text
                                 ORDER BY updated_at ASC NULLS FIRST, pet_id DESC) AS rn FROM m) WHERE rn = 1
),
loyalty AS (
  SELECT customer_id, count(*) AS n FROM (
    SELECT DISTINCT m.customer_id, name_key, species_text, breed_text FROM m
    WHERE (m.customer_id, m.pet_id) IN (SELECT customer_id, pet_id FROM pet_owners WHERE active)) GROUP BY customer_id
),
profile AS (
  SELECT s.customer_id, count(*) AS n FROM survivors s
  WHERE EXISTS (SELECT 1 FROM pet_owners o JOIN pets p ON p.pet_id = o.pet_id
                WHERE o.customer_id = s.customer_id AND o.pet_id = s.pet_id AND o.active AND p.active)
  GROUP BY s.customer_id
),
customers AS (SELECT DISTINCT customer_id FROM m)
SELECT c.customer_id, CAST(COALESCE(l.n, 0) AS BIGINT) AS loyalty_count, CAST(COALESCE(p.n, 0) AS BIGINT) AS profile_count
FROM customers c LEFT JOIN loyalty l USING (customer_id) LEFT JOIN profile p USING (customer_id)
WHERE COALESCE(l.n, 0) <> COALESCE(p.n, 0)

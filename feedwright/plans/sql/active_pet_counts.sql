-- Distinct duplicate groups per customer over links whose own flag is true.
WITH links AS (SELECT DISTINCT customer_id, pet_id FROM pet_owners WHERE active),
g AS (
  SELECT DISTINCT l.customer_id,
         CASE WHEN p.pet_name IS NULL OR NOT regexp_matches(p.pet_name, '[a-zA-Z0-9]') THEN 'BLANK'
              ELSE upper(regexp_replace(p.pet_name, '[^a-zA-Z0-9] ', '', 'g')) END AS name_key,
         COALESCE(p.species, '') AS species_text,
         COALESCE(regexp_replace(p.breed, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS breed_text
  FROM links l JOIN pets p ON p.pet_id = l.pet_id
)
SELECT customer_id, count(*) AS pet_count FROM g GROUP BY customer_id

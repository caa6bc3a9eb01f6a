-- Oldest registration per customer, name key, species text and breed text, with the group's distinct pets.
WITH links AS (SELECT DISTINCT customer_id, pet_id FROM pet_owners),
m AS (
  SELECT l.customer_id, p.pet_id, p.updated_at,
         CASE WHEN p.pet_name IS NULL OR NOT regexp_matches(p.pet_name, '[a-zA-Z0-9]') THEN 'BLANK'
              ELSE upper(regexp_replace(p.pet_name, '[^a-zA-Z0-9] ', '', 'g')) END AS name_key,
         COALESCE(p.species, '') AS species_text,
         COALESCE(regexp_replace(p.breed, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS breed_text
  FROM links l JOIN pets p ON p.pet_id = l.pet_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, name_key, species_text, breed_text
                               ORDER BY updated_at ASC NULLS FIRST, pet_id DESC) AS rn
  FROM m
),
sizes AS (
  SELECT customer_id, name_key, species_text, breed_text, count(DISTINCT pet_id) AS group_pets
  FROM m GROUP BY ALL
)
SELECT r.customer_id, r.name_key, r.species_text, r.breed_text, r.pet_id, s.group_pets
FROM ranked r JOIN sizes s USING (customer_id, name_key, species_text, breed_text)
WHERE r.rn = 1

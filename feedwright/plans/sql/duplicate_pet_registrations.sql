-- Non-surviving pets of every duplicate group with two or more pets.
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
  SELECT *, first_value(pet_id) OVER (PARTITION BY customer_id, name_key, species_text, breed_text
                                      ORDER BY updated_at ASC NULLS FIRST, pet_id DESC) AS survivor_pet_id
  FROM m
)
SELECT customer_id, survivor_pet_id, pet_id AS dropped_pet_id FROM ranked WHERE pet_id <> survivor_pet_id

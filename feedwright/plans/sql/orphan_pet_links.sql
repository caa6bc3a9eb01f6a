-- Links to a pet or a customer that does not exist.
WITH l AS (SELECT DISTINCT customer_id, pet_id FROM pet_owners),
f AS (
  SELECT customer_id, pet_id,
         pet_id NOT IN (SELECT pet_id FROM pets) AS no_pet,
         customer_id NOT IN (SELECT customer_id FROM shoppers) AS no_customer
  FROM l
)
SELECT customer_id, pet_id,
       CASE WHEN no_pet AND no_customer THEN 'both' WHEN no_pet THEN 'pet' ELSE 'customer' END AS missing
FROM f WHERE no_pet OR no_customer

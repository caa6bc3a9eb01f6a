-- Distinct links between existing customers and existing pets, with both activity flags.
SELECT DISTINCT o.customer_id, o.pet_id, o.active AS link_active, p.active AS pet_active
FROM pet_owners o JOIN pets p ON p.pet_id = o.pet_id
WHERE o.customer_id IN (SELECT customer_id FROM shoppers)

-- Customer-link-pet combinations kept by the pet feed's change rule for 2020-06-15 02:00:00.
SELECT s.customer_id, o.pet_id, timezone('UTC', s.updated_at) AS shopper_updated_at,
       timezone('UTC', o.updated_at) AS link_updated_at, timezone('UTC', p.updated_at) AS pet_updated_at
FROM shoppers s JOIN pet_owners o ON o.customer_id = s.customer_id JOIN pets p ON p.pet_id = o.pet_id
WHERE s.updated_at = TIMESTAMPTZ '2020-06-15 02:00:00+00'
   OR p.updated_at <= TIMESTAMPTZ '2020-06-15 02:00:00+00'
   OR o.updated_at <= TIMESTAMPTZ '2020-06-15 02:00:00+00'

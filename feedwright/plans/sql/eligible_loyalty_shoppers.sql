-- Distinct customer versions with a real loyalty number.
SELECT DISTINCT customer_id, enrollment_country, profile_complete, loyalty_nbr, timezone('UTC', updated_at) AS updated_at, registration_channel, member_descriptor
FROM shoppers WHERE loyalty_nbr IS NOT NULL AND loyalty_nbr <> 0

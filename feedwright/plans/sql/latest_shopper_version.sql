-- Newest version of each customer, ties broken by the other columns, greatest first and NULL last.
SELECT * EXCLUDE (rn) REPLACE (timezone('UTC', updated_at) AS updated_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, person_id DESC NULLS LAST,
                               loyalty_nbr DESC NULLS LAST, enrollment_country DESC NULLS LAST,
                               profile_complete DESC NULLS LAST, registration_channel DESC NULLS LAST,
                               member_descriptor DESC NULLS LAST) AS rn
  FROM shoppers) WHERE rn = 1

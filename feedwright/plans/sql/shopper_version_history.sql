-- Past states of each customer as periods; neighbouring versions that are equal but for their time are one.
WITH version AS (
  SELECT *, struct_pack(person_id, loyalty_nbr, enrollment_country, profile_complete, registration_channel, member_descriptor) AS state,
         row_number() OVER (
           PARTITION BY customer_id, updated_at ORDER BY person_id DESC NULLS LAST, loyalty_nbr DESC NULLS LAST,
           enrollment_country DESC NULLS LAST, profile_complete DESC NULLS LAST, registration_channel DESC NULLS LAST,
           member_descriptor DESC NULLS LAST) AS rn
  FROM shoppers
), step AS (
  SELECT *, lag(state) OVER w AS earlier, row_number() OVER w AS number FROM version WHERE rn = 1
  WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
), start AS (SELECT * FROM step WHERE number = 1 OR earlier IS DISTINCT FROM state)
SELECT customer_id, person_id, loyalty_nbr, enrollment_country, profile_complete, registration_channel, member_descriptor,
       timezone('UTC', updated_at) AS valid_from, timezone('UTC', lead(updated_at) OVER w) AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY customer_id) AS is_current
FROM start WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)

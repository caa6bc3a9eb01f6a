-- One current profile per customer.
WITH cur AS (
  SELECT t.* FROM till_lines t
  WHERE NOT EXISTS (
    SELECT 1 FROM till_lines u
    WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id AND u.product_id IS NOT DISTINCT FROM t.product_id
      AND u.loaded_at IS NOT DISTINCT FROM t.loaded_at AND u.updated_at IS NOT NULL
      AND (t.updated_at IS NULL OR u.updated_at > t.updated_at))
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, person_id DESC NULLS LAST,
                                 loyalty_nbr DESC NULLS LAST, enrollment_country DESC NULLS LAST,
                                 profile_complete DESC NULLS LAST, registration_channel DESC NULLS LAST,
                                 member_descriptor DESC NULLS LAST) AS rn
    FROM shoppers) WHERE rn = 1
), tier AS (
  SELECT account_id, tier_level FROM (
    SELECT a.account_id, t.tier_level,
           row_number() OVER (PARTITION BY a.account_id ORDER BY a.updated_at DESC NULLS LAST, a.member_id DESC NULLS LAST,
                              t.level_joined_at DESC NULLS LAST, t.ranking_set DESC NULLS LAST, t.tier_level DESC NULLS LAST,
                              t.expires_at DESC NULLS LAST, a.enrolled_at DESC NULLS LAST,
                              a.enrollment_location DESC NULLS LAST) AS rn
    FROM loyalty_accounts a LEFT JOIN member_tiers t ON t.member_id = a.member_id
    WHERE a.id_type = 'LoyaltyID') WHERE rn = 1
), pc AS (
  SELECT customer_id, count(*) AS pet_count FROM (
    SELECT DISTINCT l.customer_id,
           CASE WHEN p.pet_name IS NULL OR NOT regexp_matches(p.pet_name, '[a-zA-Z0-9]') THEN 'BLANK'
                ELSE upper(regexp_replace(p.pet_name, '[^a-zA-Z0-9] ', '', 'g')) END,
           COALESCE(p.species, ''), COALESCE(regexp_replace(p.breed, '[ \t\n\v\f\r]+', ' ', 'g'), '')
    FROM pet_owners l JOIN pets p ON p.pet_id = l.pet_id WHERE l.active) GROUP BY customer_id
), ap AS (
  SELECT person_id, count(DISTINCT appointment_id) AS n FROM appointments WHERE person_id IS NOT NULL GROUP BY person_id
), sales AS (
  SELECT customer_id, count(*) AS lines, sum(net_sales_amt) AS net_sales FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT l.customer_id, l.loyalty_nbr, l.registration_channel, tier.tier_level,
       CAST(COALESCE(pc.pet_count, 0) AS BIGINT) AS pet_count, CAST(COALESCE(ap.n, 0) AS BIGINT) AS appointments,
       CAST(COALESCE(sales.lines, 0) AS BIGINT) AS lines, CAST(COALESCE(sales.net_sales, 0) AS DECIMAL(28,2)) AS net_sales
FROM latest l LEFT JOIN tier ON tier.account_id = l.loyalty_nbr LEFT JOIN pc ON pc.customer_id = l.customer_id
LEFT JOIN ap ON ap.person_id = l.person_id LEFT JOIN sales ON sales.customer_id = l.customer_id

-- Lines and net sales per ranking set, tier and month, by the tier held on the day of each sale.
WITH cur AS (
  SELECT t.* FROM till_lines t
  WHERE NOT EXISTS (
    SELECT 1 FROM till_lines u
    WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id AND u.product_id IS NOT DISTINCT FROM t.product_id
      AND u.loaded_at IS NOT DISTINCT FROM t.loaded_at AND u.updated_at IS NOT NULL
      AND (t.updated_at IS NULL OR u.updated_at > t.updated_at))
), line AS (SELECT row_number() OVER () AS line, customer_id, business_day, net_sales_amt FROM cur),
version AS (
  SELECT customer_id, loyalty_nbr, row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, person_id DESC NULLS LAST, loyalty_nbr DESC NULLS LAST,
    enrollment_country DESC NULLS LAST, profile_complete DESC NULLS LAST, registration_channel DESC NULLS LAST,
    member_descriptor DESC NULLS LAST) AS rn
  FROM shoppers
), member AS (
  SELECT account_id, member_id, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, member_id DESC NULLS LAST) AS rn
  FROM loyalty_accounts WHERE id_type = 'LoyaltyID'
), held AS (
  SELECT l.line, l.business_day, l.net_sales_amt, t.ranking_set, t.tier_level, row_number() OVER (
    PARTITION BY l.line, t.ranking_set ORDER BY t.level_joined_at DESC, t.tier_level DESC NULLS LAST) AS rn
  FROM line l JOIN version v ON v.customer_id = l.customer_id AND v.rn = 1 AND v.loyalty_nbr <> 0
  JOIN member m ON m.account_id = v.loyalty_nbr AND m.rn = 1
  JOIN member_tiers t ON t.member_id = m.member_id
    AND CAST(timezone('UTC', t.level_joined_at) AS DATE) <= l.business_day
    AND (t.expires_at IS NULL OR CAST(timezone('UTC', t.expires_at) AS DATE) > l.business_day)
)
SELECT ranking_set, tier_level, CAST(date_trunc('month', business_day) AS DATE) AS month, count(*) AS lines,
       CAST(sum(net_sales_amt) AS DECIMAL(28,2)) AS net_sales
FROM held WHERE rn = 1 GROUP BY ALL

-- Newest member version with one tier ranking per loyalty account, ties broken deterministically.
WITH r AS (
  SELECT a.account_id, a.member_id, a.enrolled_at, a.enrollment_location, a.updated_at,
         t.ranking_set, t.tier_level, t.level_joined_at, t.expires_at,
         row_number() OVER (PARTITION BY a.account_id ORDER BY a.updated_at DESC NULLS LAST, a.member_id DESC NULLS LAST,
                            t.level_joined_at DESC NULLS LAST, t.ranking_set DESC NULLS LAST, t.tier_level DESC NULLS LAST,
                            t.expires_at DESC NULLS LAST, a.enrolled_at DESC NULLS LAST,
                            a.enrollment_location DESC NULLS LAST) AS rn
  FROM loyalty_accounts a LEFT JOIN member_tiers t ON t.member_id = a.member_id
  WHERE a.id_type = 'LoyaltyID'
)
SELECT * EXCLUDE (rn) REPLACE (timezone('UTC', enrolled_at) AS enrolled_at, timezone('UTC', updated_at) AS updated_at,
  timezone('UTC', level_joined_at) AS level_joined_at, timezone('UTC', expires_at) AS expires_at) FROM r WHERE rn = 1

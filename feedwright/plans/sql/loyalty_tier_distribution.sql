-- Loyalty accounts per ranking set and tier level of their current tier.
WITH r AS (
  SELECT a.account_id, t.ranking_set, t.tier_level,
         row_number() OVER (PARTITION BY a.account_id ORDER BY a.updated_at DESC NULLS LAST, a.member_id DESC NULLS LAST,
                            t.level_joined_at DESC NULLS LAST, t.ranking_set DESC NULLS LAST, t.tier_level DESC NULLS LAST,
                            t.expires_at DESC NULLS LAST, a.enrolled_at DESC NULLS LAST,
                            a.enrollment_location DESC NULLS LAST) AS rn
  FROM loyalty_accounts a LEFT JOIN member_tiers t ON t.member_id = a.member_id
  WHERE a.id_type = 'LoyaltyID'
)
SELECT ranking_set, tier_level, count(*) AS accounts FROM r WHERE rn = 1 GROUP BY ALL

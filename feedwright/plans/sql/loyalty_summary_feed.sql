-- The loyalty summary batch of 2020-06-15 02:00:00.
WITH cc AS (
  SELECT DISTINCT customer_id, enrollment_country, profile_complete, loyalty_nbr, updated_at, registration_channel, member_descriptor
  FROM shoppers WHERE loyalty_nbr IS NOT NULL AND loyalty_nbr <> 0 AND updated_at = TIMESTAMPTZ '2020-06-15 02:00:00+00'
),
tier AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.account_id, a.member_id, a.enrolled_at, a.enrollment_location, a.updated_at,
           t.ranking_set, t.tier_level, t.level_joined_at, t.expires_at,
           row_number() OVER (PARTITION BY a.account_id ORDER BY a.updated_at DESC NULLS LAST, a.member_id DESC NULLS LAST,
                              t.level_joined_at DESC NULLS LAST, t.ranking_set DESC NULLS LAST, t.tier_level DESC NULLS LAST,
                              t.expires_at DESC NULLS LAST, a.enrolled_at DESC NULLS LAST,
                              a.enrollment_location DESC NULLS LAST) AS rn
    FROM loyalty_accounts a LEFT JOIN member_tiers t ON t.member_id = a.member_id
    WHERE a.id_type = 'LoyaltyID') WHERE rn = 1
),
pc AS (
  SELECT customer_id, count(*) AS pet_count FROM (
    SELECT DISTINCT l.customer_id,
           CASE WHEN p.pet_name IS NULL OR NOT regexp_matches(p.pet_name, '[a-zA-Z0-9]') THEN 'BLANK'
                ELSE upper(regexp_replace(p.pet_name, '[^a-zA-Z0-9] ', '', 'g')) END,
           COALESCE(p.species, ''), COALESCE(regexp_replace(p.breed, '[ \t\n\v\f\r]+', ' ', 'g'), '')
    FROM pet_owners l JOIN pets p ON p.pet_id = l.pet_id WHERE l.active) GROUP BY customer_id
)
SELECT cc.customer_id AS EID, cc.loyalty_nbr AS LoyaltyNbr, COALESCE(cc.profile_complete, false) AS ProfileCompletionFlag,
       COALESCE(cc.enrollment_country, '') AS CountryOfEnrollment,
       strftime(timezone('UTC', tier.enrolled_at), '%Y-%m-%d %H:%M:%S') AS EnrollmentDttm,
       COALESCE(tier.enrollment_location, '') AS StoreOfEnrollment,
       CAST(COALESCE(pc.pet_count, 0) AS BIGINT) AS TotalPets,
       cc.registration_channel AS RegistrationChannel, cc.member_descriptor AS MemberDescriptor,
       tier.ranking_set AS RankingSet, tier.tier_level AS RankingSetLevel,
       strftime(timezone('UTC', tier.level_joined_at), '%Y-%m-%d %H:%M:%S') AS RankingSetLevelJoinDate,
       strftime(timezone('UTC', tier.expires_at), '%Y-%m-%d %H:%M:%S') AS RankingMemberDescriptorExpirationDate,
       '2020-06-15 02:00:00' AS file_dt_tm
FROM cc JOIN tier ON tier.account_id = cc.loyalty_nbr LEFT JOIN pc ON pc.customer_id = cc.customer_id

-- Tier join and expiry times as UTC text; NULL stays NULL.
SELECT member_id, strftime(timezone('UTC', level_joined_at), '%Y-%m-%d %H:%M:%S') AS joined_text,
       strftime(timezone('UTC', expires_at), '%Y-%m-%d %H:%M:%S') AS expires_text
FROM member_tiers

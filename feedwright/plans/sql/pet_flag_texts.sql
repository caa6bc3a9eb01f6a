-- Link AND pet activity per link to an existing pet, as 'true', 'false' or ''.
SELECT o.customer_id, o.pet_id,
       COALESCE(CAST((o.active AND p.active) AS VARCHAR), '') AS active_flag,
       COALESCE(CAST(p.active AS VARCHAR), '') AS pet_active_text
FROM pet_owners o JOIN pets p ON p.pet_id = o.pet_id

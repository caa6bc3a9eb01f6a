-- Birth date as UTC text; the year-one placeholder and NULL as ''.
SELECT pet_id,
       CASE WHEN birth_date IS NULL OR birth_date = TIMESTAMPTZ '0001-01-01 00:00:00+00' THEN ''
            ELSE CAST(timezone('UTC', birth_date) AS VARCHAR) END AS birth_text
FROM pets

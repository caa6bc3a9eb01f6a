-- Name key of each pet: BLANK without an ASCII letter or digit, else punctuation-space pairs removed, upper-cased.
SELECT pet_id,
       CASE WHEN pet_name IS NULL OR NOT regexp_matches(pet_name, '[a-zA-Z0-9]') THEN 'BLANK'
            ELSE upper(regexp_replace(pet_name, '[^a-zA-Z0-9] ', '', 'g')) END AS name_key
FROM pets

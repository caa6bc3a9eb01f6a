-- Free-text pet attributes with whitespace runs collapsed to one space, NULL as ''.
SELECT pet_id,
       COALESCE(regexp_replace(breed, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS breed_text,
       COALESCE(regexp_replace(color, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS color_text,
       COALESCE(regexp_replace(markings, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS markings_text,
       COALESCE(regexp_replace(service_restrictions, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS restrictions_text,
       COALESCE(regexp_replace(medical_conditions, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS conditions_text
FROM pets

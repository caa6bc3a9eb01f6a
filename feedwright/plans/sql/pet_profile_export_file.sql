-- The pet profile export of 2020-06-15 02:00:00 read back: every field as text, outer white space removed, '' when empty.
WITH batch AS (
WITH c AS (
  SELECT s.customer_id AS EID, p.pet_id AS PetEID,
         COALESCE(CAST((o.active AND p.active) AS VARCHAR), '') AS ActiveFlag,
         CASE WHEN p.pet_name IS NULL OR NOT regexp_matches(p.pet_name, '[a-zA-Z0-9]') THEN 'BLANK'
              ELSE upper(regexp_replace(p.pet_name, '[^a-zA-Z0-9] ', '', 'g')) END AS PetName,
         CASE WHEN p.birth_date IS NULL OR p.birth_date = TIMESTAMPTZ '0001-01-01 00:00:00+00' THEN ''
              ELSE CAST(timezone('UTC', p.birth_date) AS VARCHAR) END AS BirthDate,
         COALESCE(p.species, '') AS SpeciesDescription,
         COALESCE(CAST(p.species_first_party AS VARCHAR), '') AS SpeciesIsFirstParty,
         COALESCE(regexp_replace(p.breed, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS BreedDescription,
         COALESCE(CAST(p.breed_aggressive AS VARCHAR), '') AS BreedIsAgressive,
         COALESCE(CAST(p.mixed_breed AS VARCHAR), '') AS MixedBreedFlag,
         COALESCE(p.gender, '') AS Gender,
         COALESCE(regexp_replace(p.color, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS ColorDescription,
         COALESCE(regexp_replace(p.markings, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS Markings,
         COALESCE(CAST(p.weight AS VARCHAR), '') AS Weight,
         COALESCE(CAST(p.child AS VARCHAR), '') AS ChildFlag,
         COALESCE(CAST(p.spayed_neutered AS VARCHAR), '') AS SpayedNeuteredFlag,
         COALESCE(CAST(p.adopted AS VARCHAR), '') AS AdoptionFlag,
         '' AS AdoptionDate,
         COALESCE(regexp_replace(p.service_restrictions, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS ServiceRestrictions,
         COALESCE(regexp_replace(p.medical_conditions, '[ \t\n\v\f\r]+', ' ', 'g'), '') AS MedicalConditions,
         COALESCE(CAST(p.do_not_book AS VARCHAR), '') AS DoNotBookFlag,
         lower(p.do_not_book_reason) AS DoNotBookReason,
         '2020-06-15 02:00:00' AS CreateDttm, '2020-06-15 02:00:00' AS UpdateDttm, '2020-06-15 02:00:00' AS file_dt_tm,
         p.updated_at AS pet_updated_at
  FROM shoppers s JOIN pet_owners o ON o.customer_id = s.customer_id JOIN pets p ON p.pet_id = o.pet_id
  WHERE s.updated_at = TIMESTAMPTZ '2020-06-15 02:00:00+00'
     OR p.updated_at <= TIMESTAMPTZ '2020-06-15 02:00:00+00'
     OR o.updated_at <= TIMESTAMPTZ '2020-06-15 02:00:00+00'
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY PetName, EID, SpeciesDescription, BreedDescription
                               ORDER BY pet_updated_at ASC NULLS FIRST, PetEID DESC) AS rn
  FROM c
)
SELECT * EXCLUDE (pet_updated_at, rn) FROM r WHERE rn = 1
)
SELECT COALESCE(regexp_replace(CAST(EID AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS EID,
       COALESCE(regexp_replace(CAST(PetEID AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS PetEID,
       COALESCE(regexp_replace(CAST(ActiveFlag AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS ActiveFlag,
       COALESCE(regexp_replace(CAST(PetName AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS PetName,
       COALESCE(regexp_replace(CAST(BirthDate AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS BirthDate,
       COALESCE(regexp_replace(CAST(SpeciesDescription AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS SpeciesDescription,
       COALESCE(regexp_replace(CAST(SpeciesIsFirstParty AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS SpeciesIsFirstParty,
       COALESCE(regexp_replace(CAST(BreedDescription AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS BreedDescription,
       COALESCE(regexp_replace(CAST(BreedIsAgressive AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS BreedIsAgressive,
       COALESCE(regexp_replace(CAST(MixedBreedFlag AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS MixedBreedFlag,
       COALESCE(regexp_replace(CAST(Gender AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS Gender,
       COALESCE(regexp_replace(CAST(ColorDescription AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS ColorDescription,
       COALESCE(regexp_replace(CAST(Markings AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS Markings,
       COALESCE(regexp_replace(CAST(Weight AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS Weight,
       COALESCE(regexp_replace(CAST(ChildFlag AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS ChildFlag,
       COALESCE(regexp_replace(CAST(SpayedNeuteredFlag AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS SpayedNeuteredFlag,
       COALESCE(regexp_replace(CAST(AdoptionFlag AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS AdoptionFlag,
       COALESCE(regexp_replace(CAST(AdoptionDate AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS AdoptionDate,
       COALESCE(regexp_replace(CAST(ServiceRestrictions AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS ServiceRestrictions,
       COALESCE(regexp_replace(CAST(MedicalConditions AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS MedicalConditions,
       COALESCE(regexp_replace(CAST(DoNotBookFlag AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS DoNotBookFlag,
       COALESCE(regexp_replace(CAST(DoNotBookReason AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS DoNotBookReason,
       COALESCE(regexp_replace(CAST(CreateDttm AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CreateDttm,
       COALESCE(regexp_replace(CAST(UpdateDttm AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS UpdateDttm
FROM batch

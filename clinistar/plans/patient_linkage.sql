-- Per patient number: the smallest number reached over shared traits, and how many numbers the person has.
WITH RECURSIVE held AS (
  SELECT DISTINCT patient_id, kind, born, first, value FROM (
    SELECT patient_id, LOWER(TRIM(first_name, ' ')) AS first,
         CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE)
              WHEN regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN TRY_CAST(date_of_birth[7:10] || '-' || date_of_birth[1:2] || '-' || date_of_birth[4:5] AS DATE) END AS born,
         UNNEST(['name', 'contact']) AS kind, UNNEST([LOWER(TRIM(last_name, ' ')), contact_number]) AS value
    FROM patients_data
  ) WHERE born IS NOT NULL AND regexp_matches(first, '\S') AND regexp_matches(value, '\S')
), links AS (
  SELECT DISTINCT a.patient_id AS a, b.patient_id AS b FROM held a JOIN held b USING (kind, born, first, value)
), reached AS (
  SELECT DISTINCT patient_id AS a, patient_id AS b FROM patients_data
  UNION
  SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)
SELECT a AS patient_id, MIN(b) AS person_id, COUNT(*) AS patient_ids FROM reached GROUP BY a

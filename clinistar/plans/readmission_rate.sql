-- Per diagnosis: discharges, and those with an admission of the same patient 1 to 30 days later.
WITH stays AS (
  SELECT patient_id, LOWER(TRIM(diagnosis, ' ')) AS diagnosis,
       CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(admission_date AS DATE)
            WHEN regexp_full_match(admission_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN TRY_CAST(admission_date[7:10] || '-' || admission_date[1:2] || '-' || admission_date[4:5] AS DATE) END AS admitted,
       CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(discharge_date AS DATE)
            WHEN regexp_full_match(discharge_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN TRY_CAST(discharge_date[7:10] || '-' || discharge_date[1:2] || '-' || discharge_date[4:5] AS DATE) END AS discharged
  FROM (SELECT DISTINCT * FROM medical_records)
), ended AS (
  SELECT diagnosis, EXISTS (
    SELECT 1 FROM stays s WHERE s.patient_id = e.patient_id
      AND s.admitted BETWEEN e.discharged + 1 AND e.discharged + 30
  ) AS back
  FROM stays e WHERE patient_id IS NOT NULL AND discharged >= admitted
)
SELECT diagnosis, COUNT(*) AS discharges, COUNT(*) FILTER (back) AS readmitted,
       COUNT(*) FILTER (back) / COUNT(*) AS rate
FROM ended GROUP BY diagnosis

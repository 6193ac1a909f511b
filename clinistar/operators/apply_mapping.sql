-- Admissions conformed: dates parsed only from exact ISO text, treatment renamed.
SELECT record_id, patient_id,
       CASE WHEN (regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(admission_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END AS admission_date,
       CASE WHEN (regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(discharge_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END AS discharge_date,
       diagnosis, treatment_description AS treatment, prescribed_medications
FROM medical_records

-- Trials ending before they start and admissions discharged before admission.
SELECT 'clinical_trials' AS table_name, trial_id AS row_key, start_date AS start_value, end_date AS end_value,
       CAST(date_diff('day', CASE WHEN (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END, CASE WHEN (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS days_inverted
FROM clinical_trials
WHERE CASE WHEN (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END IS NOT NULL AND CASE WHEN (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END IS NOT NULL AND CASE WHEN (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END < CASE WHEN (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END
UNION ALL
SELECT 'medical_records' AS table_name, record_id AS row_key, admission_date AS start_value, discharge_date AS end_value,
       CAST(date_diff('day', CASE WHEN (regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(discharge_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END, CASE WHEN (regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(admission_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS days_inverted
FROM medical_records
WHERE CASE WHEN (regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(admission_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END IS NOT NULL AND CASE WHEN (regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(discharge_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END IS NOT NULL AND CASE WHEN (regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(discharge_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END < CASE WHEN (regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(admission_date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END

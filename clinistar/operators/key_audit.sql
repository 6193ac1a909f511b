-- Violations of the declared primary and foreign keys, one row per constraint.
WITH fact AS (
  SELECT r.record_id, r.patient_id, i.imaging_type, c.trial_name, l.test_name, r.treatment_description,
         c.start_date, c.end_date, tp.enrollment_date, r.admission_date, r.discharge_date
  FROM medical_records r
  JOIN patients_data p ON p.patient_id = r.patient_id
  JOIN imaging_results i ON i.patient_id = r.patient_id
  JOIN lab_results l ON l.patient_id = r.patient_id
  JOIN trial_participants tp ON tp.patient_id = r.patient_id
  JOIN clinical_trials c ON c.trial_id = tp.trial_id
)
SELECT 'patients_data' AS table_name, 'patient_id' AS column_name, 'primary' AS kind,
       COALESCE(SUM(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE key IS NOT NULL AND n > 1) AS repeated_keys,
       0 AS orphans, COALESCE(SUM(n), 0) AS rows
FROM (SELECT patient_id AS key, COUNT(*) AS n FROM patients_data GROUP BY 1)
UNION ALL
SELECT 'medical_records' AS table_name, 'record_id' AS column_name, 'primary' AS kind,
       COALESCE(SUM(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE key IS NOT NULL AND n > 1) AS repeated_keys,
       0 AS orphans, COALESCE(SUM(n), 0) AS rows
FROM (SELECT record_id AS key, COUNT(*) AS n FROM medical_records GROUP BY 1)
UNION ALL
SELECT 'imaging_results' AS table_name, 'result_id' AS column_name, 'primary' AS kind,
       COALESCE(SUM(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE key IS NOT NULL AND n > 1) AS repeated_keys,
       0 AS orphans, COALESCE(SUM(n), 0) AS rows
FROM (SELECT result_id AS key, COUNT(*) AS n FROM imaging_results GROUP BY 1)
UNION ALL
SELECT 'lab_results' AS table_name, 'result_id' AS column_name, 'primary' AS kind,
       COALESCE(SUM(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE key IS NOT NULL AND n > 1) AS repeated_keys,
       0 AS orphans, COALESCE(SUM(n), 0) AS rows
FROM (SELECT result_id AS key, COUNT(*) AS n FROM lab_results GROUP BY 1)
UNION ALL
SELECT 'clinical_trials' AS table_name, 'trial_id' AS column_name, 'primary' AS kind,
       COALESCE(SUM(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE key IS NOT NULL AND n > 1) AS repeated_keys,
       0 AS orphans, COALESCE(SUM(n), 0) AS rows
FROM (SELECT trial_id AS key, COUNT(*) AS n FROM clinical_trials GROUP BY 1)
UNION ALL
SELECT 'trial_participants' AS table_name, 'participant_id' AS column_name, 'primary' AS kind,
       COALESCE(SUM(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE key IS NOT NULL AND n > 1) AS repeated_keys,
       0 AS orphans, COALESCE(SUM(n), 0) AS rows
FROM (SELECT participant_id AS key, COUNT(*) AS n FROM trial_participants GROUP BY 1)
UNION ALL
SELECT 'fact_table' AS table_name, 'record_id' AS column_name, 'primary' AS kind,
       COALESCE(SUM(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE key IS NOT NULL AND n > 1) AS repeated_keys,
       0 AS orphans, COALESCE(SUM(n), 0) AS rows
FROM (SELECT record_id AS key, COUNT(*) AS n FROM fact GROUP BY 1)
UNION ALL
SELECT 'medical_records' AS table_name, 'patient_id' AS column_name, 'foreign' AS kind,
       COUNT(*) FILTER (WHERE c.patient_id IS NULL) AS null_keys,
       0 AS repeated_keys,
       COUNT(*) FILTER (WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM patients_data WHERE patient_id IS NOT NULL)) AS orphans,
       COUNT(*) AS rows
FROM medical_records c
UNION ALL
SELECT 'imaging_results' AS table_name, 'patient_id' AS column_name, 'foreign' AS kind,
       COUNT(*) FILTER (WHERE c.patient_id IS NULL) AS null_keys,
       0 AS repeated_keys,
       COUNT(*) FILTER (WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM patients_data WHERE patient_id IS NOT NULL)) AS orphans,
       COUNT(*) AS rows
FROM imaging_results c
UNION ALL
SELECT 'lab_results' AS table_name, 'patient_id' AS column_name, 'foreign' AS kind,
       COUNT(*) FILTER (WHERE c.patient_id IS NULL) AS null_keys,
       0 AS repeated_keys,
       COUNT(*) FILTER (WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM patients_data WHERE patient_id IS NOT NULL)) AS orphans,
       COUNT(*) AS rows
FROM lab_results c
UNION ALL
SELECT 'trial_participants' AS table_name, 'patient_id' AS column_name, 'foreign' AS kind,
       COUNT(*) FILTER (WHERE c.patient_id IS NULL) AS null_keys,
       0 AS repeated_keys,
       COUNT(*) FILTER (WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM patients_data WHERE patient_id IS NOT NULL)) AS orphans,
       COUNT(*) AS rows
FROM trial_participants c
UNION ALL
SELECT 'trial_participants' AS table_name, 'trial_id' AS column_name, 'foreign' AS kind,
       COUNT(*) FILTER (WHERE c.trial_id IS NULL) AS null_keys,
       0 AS repeated_keys,
       COUNT(*) FILTER (WHERE c.trial_id IS NOT NULL AND c.trial_id NOT IN (SELECT trial_id FROM clinical_trials WHERE trial_id IS NOT NULL)) AS orphans,
       COUNT(*) AS rows
FROM trial_participants c

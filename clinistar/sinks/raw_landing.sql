-- One status row per landed table.
SELECT 'patients_data' AS table_name, 'ok' AS status, CAST(NULL AS VARCHAR) AS error, COUNT(*) AS row_count FROM patients_data
UNION ALL
SELECT 'medical_records' AS table_name, 'ok' AS status, CAST(NULL AS VARCHAR) AS error, COUNT(*) AS row_count FROM medical_records
UNION ALL
SELECT 'imaging_results' AS table_name, 'ok' AS status, CAST(NULL AS VARCHAR) AS error, COUNT(*) AS row_count FROM imaging_results
UNION ALL
SELECT 'lab_results' AS table_name, 'ok' AS status, CAST(NULL AS VARCHAR) AS error, COUNT(*) AS row_count FROM lab_results
UNION ALL
SELECT 'clinical_trial' AS table_name, 'ok' AS status, CAST(NULL AS VARCHAR) AS error, COUNT(*) AS row_count FROM clinical_trials
UNION ALL
SELECT 'trial_participants' AS table_name, 'ok' AS status, CAST(NULL AS VARCHAR) AS error, COUNT(*) AS row_count FROM trial_participants

-- Declared key values held by several rows, and whether those rows are exact copies.
SELECT 'patients_data' AS table_name, key_value, SUM(n) AS copies, COUNT(*) = 1 AS identical
FROM (SELECT patient_id AS key_value, patient_id, first_name, last_name, date_of_birth, gender, ethnicity, address, contact_number, COUNT(*) AS n FROM patients_data WHERE patient_id IS NOT NULL GROUP BY ALL)
GROUP BY key_value HAVING SUM(n) > 1
UNION ALL
SELECT 'medical_records' AS table_name, key_value, SUM(n) AS copies, COUNT(*) = 1 AS identical
FROM (SELECT record_id AS key_value, record_id, patient_id, admission_date, discharge_date, diagnosis, treatment_description, prescribed_medications, COUNT(*) AS n FROM medical_records WHERE record_id IS NOT NULL GROUP BY ALL)
GROUP BY key_value HAVING SUM(n) > 1
UNION ALL
SELECT 'imaging_results' AS table_name, key_value, SUM(n) AS copies, COUNT(*) = 1 AS identical
FROM (SELECT result_id AS key_value, result_id, patient_id, imaging_type, imaging_date, image_url, findings, COUNT(*) AS n FROM imaging_results WHERE result_id IS NOT NULL GROUP BY ALL)
GROUP BY key_value HAVING SUM(n) > 1
UNION ALL
SELECT 'lab_results' AS table_name, key_value, SUM(n) AS copies, COUNT(*) = 1 AS identical
FROM (SELECT result_id AS key_value, result_id, patient_id, test_name, test_date, test_result, reference_range, COUNT(*) AS n FROM lab_results WHERE result_id IS NOT NULL GROUP BY ALL)
GROUP BY key_value HAVING SUM(n) > 1
UNION ALL
SELECT 'clinical_trials' AS table_name, key_value, SUM(n) AS copies, COUNT(*) = 1 AS identical
FROM (SELECT trial_id AS key_value, trial_id, trial_name, principal_investigator, start_date, end_date, trial_description, COUNT(*) AS n FROM clinical_trials WHERE trial_id IS NOT NULL GROUP BY ALL)
GROUP BY key_value HAVING SUM(n) > 1
UNION ALL
SELECT 'trial_participants' AS table_name, key_value, SUM(n) AS copies, COUNT(*) = 1 AS identical
FROM (SELECT participant_id AS key_value, participant_id, trial_id, patient_id, enrollment_date, participant_status, COUNT(*) AS n FROM trial_participants WHERE participant_id IS NOT NULL GROUP BY ALL)
GROUP BY key_value HAVING SUM(n) > 1

-- Foreign key values that match no parent key, with their number of child rows.
SELECT 'medical_records' AS table_name, 'patient_id' AS column_name, patient_id AS ref_value, COUNT(*) AS rows
FROM medical_records
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients_data WHERE patient_id IS NOT NULL)
GROUP BY patient_id
UNION ALL
SELECT 'imaging_results' AS table_name, 'patient_id' AS column_name, patient_id AS ref_value, COUNT(*) AS rows
FROM imaging_results
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients_data WHERE patient_id IS NOT NULL)
GROUP BY patient_id
UNION ALL
SELECT 'lab_results' AS table_name, 'patient_id' AS column_name, patient_id AS ref_value, COUNT(*) AS rows
FROM lab_results
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients_data WHERE patient_id IS NOT NULL)
GROUP BY patient_id
UNION ALL
SELECT 'trial_participants' AS table_name, 'patient_id' AS column_name, patient_id AS ref_value, COUNT(*) AS rows
FROM trial_participants
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients_data WHERE patient_id IS NOT NULL)
GROUP BY patient_id
UNION ALL
SELECT 'trial_participants' AS table_name, 'trial_id' AS column_name, trial_id AS ref_value, COUNT(*) AS rows
FROM trial_participants
WHERE trial_id IS NOT NULL AND trial_id NOT IN (SELECT trial_id FROM clinical_trials WHERE trial_id IS NOT NULL)
GROUP BY trial_id

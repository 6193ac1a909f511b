WITH chosen AS (
  SELECT patient_id FROM (
    SELECT patient_id FROM patients_data
    UNION ALL SELECT patient_id FROM medical_records
    UNION ALL SELECT patient_id FROM imaging_results
    UNION ALL SELECT patient_id FROM lab_results
    UNION ALL SELECT patient_id FROM trial_participants
  ) WHERE patient_id IS NOT NULL GROUP BY patient_id ORDER BY COUNT(*) DESC, patient_id LIMIT 1
), rows AS (
  SELECT 'patients_data' AS table_name, * FROM patients_data WHERE patient_id IN (FROM chosen)
  UNION ALL BY NAME SELECT 'medical_records' AS table_name, * FROM medical_records WHERE patient_id IN (FROM chosen)
  UNION ALL BY NAME SELECT 'imaging_results' AS table_name, * FROM imaging_results WHERE patient_id IN (FROM chosen)
  UNION ALL BY NAME SELECT 'lab_results' AS table_name, * FROM lab_results WHERE patient_id IN (FROM chosen)
  UNION ALL BY NAME SELECT 'trial_participants' AS table_name, * FROM trial_participants WHERE patient_id IN (FROM chosen)
  UNION ALL BY NAME SELECT 'clinical_trials' AS table_name, * FROM clinical_trials WHERE trial_id IN (
    SELECT trial_id FROM trial_participants WHERE patient_id IN (FROM chosen))
)
SELECT table_name, patient_id, first_name, last_name, date_of_birth, gender, ethnicity,
       address, contact_number, record_id, admission_date, discharge_date, diagnosis, treatment_description,
       prescribed_medications, result_id, imaging_type, imaging_date, image_url, findings, test_name,
       test_date, test_result, reference_range, participant_id, trial_id, enrollment_date, participant_status,
       trial_name, principal_investigator, start_date, end_date, trial_description
FROM rows

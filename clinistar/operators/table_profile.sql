-- Per source column: position, type, non-null values and the table's row count.
SELECT 'patients_data' AS table_name, 0 AS position, 'patient_id' AS column_name, 'string' AS data_type, COUNT(patient_id) AS non_null, COUNT(*) AS row_count FROM patients_data
UNION ALL
SELECT 'patients_data' AS table_name, 1 AS position, 'first_name' AS column_name, 'string' AS data_type, COUNT(first_name) AS non_null, COUNT(*) AS row_count FROM patients_data
UNION ALL
SELECT 'patients_data' AS table_name, 2 AS position, 'last_name' AS column_name, 'string' AS data_type, COUNT(last_name) AS non_null, COUNT(*) AS row_count FROM patients_data
UNION ALL
SELECT 'patients_data' AS table_name, 3 AS position, 'date_of_birth' AS column_name, 'string' AS data_type, COUNT(date_of_birth) AS non_null, COUNT(*) AS row_count FROM patients_data
UNION ALL
SELECT 'patients_data' AS table_name, 4 AS position, 'gender' AS column_name, 'string' AS data_type, COUNT(gender) AS non_null, COUNT(*) AS row_count FROM patients_data
UNION ALL
SELECT 'patients_data' AS table_name, 5 AS position, 'ethnicity' AS column_name, 'string' AS data_type, COUNT(ethnicity) AS non_null, COUNT(*) AS row_count FROM patients_data
UNION ALL
SELECT 'patients_data' AS table_name, 6 AS position, 'address' AS column_name, 'string' AS data_type, COUNT(address) AS non_null, COUNT(*) AS row_count FROM patients_data
UNION ALL
SELECT 'patients_data' AS table_name, 7 AS position, 'contact_number' AS column_name, 'string' AS data_type, COUNT(contact_number) AS non_null, COUNT(*) AS row_count FROM patients_data
UNION ALL
SELECT 'medical_records' AS table_name, 0 AS position, 'record_id' AS column_name, 'string' AS data_type, COUNT(record_id) AS non_null, COUNT(*) AS row_count FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 1 AS position, 'patient_id' AS column_name, 'string' AS data_type, COUNT(patient_id) AS non_null, COUNT(*) AS row_count FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 2 AS position, 'admission_date' AS column_name, 'string' AS data_type, COUNT(admission_date) AS non_null, COUNT(*) AS row_count FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 3 AS position, 'discharge_date' AS column_name, 'string' AS data_type, COUNT(discharge_date) AS non_null, COUNT(*) AS row_count FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 4 AS position, 'diagnosis' AS column_name, 'string' AS data_type, COUNT(diagnosis) AS non_null, COUNT(*) AS row_count FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 5 AS position, 'treatment_description' AS column_name, 'string' AS data_type, COUNT(treatment_description) AS non_null, COUNT(*) AS row_count FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 6 AS position, 'prescribed_medications' AS column_name, 'string' AS data_type, COUNT(prescribed_medications) AS non_null, COUNT(*) AS row_count FROM medical_records
UNION ALL
SELECT 'imaging_results' AS table_name, 0 AS position, 'result_id' AS column_name, 'string' AS data_type, COUNT(result_id) AS non_null, COUNT(*) AS row_count FROM imaging_results
UNION ALL
SELECT 'imaging_results' AS table_name, 1 AS position, 'patient_id' AS column_name, 'string' AS data_type, COUNT(patient_id) AS non_null, COUNT(*) AS row_count FROM imaging_results
UNION ALL
SELECT 'imaging_results' AS table_name, 2 AS position, 'imaging_type' AS column_name, 'string' AS data_type, COUNT(imaging_type) AS non_null, COUNT(*) AS row_count FROM imaging_results
UNION ALL
SELECT 'imaging_results' AS table_name, 3 AS position, 'imaging_date' AS column_name, 'string' AS data_type, COUNT(imaging_date) AS non_null, COUNT(*) AS row_count FROM imaging_results
UNION ALL
SELECT 'imaging_results' AS table_name, 4 AS position, 'image_url' AS column_name, 'string' AS data_type, COUNT(image_url) AS non_null, COUNT(*) AS row_count FROM imaging_results
UNION ALL
SELECT 'imaging_results' AS table_name, 5 AS position, 'findings' AS column_name, 'string' AS data_type, COUNT(findings) AS non_null, COUNT(*) AS row_count FROM imaging_results
UNION ALL
SELECT 'lab_results' AS table_name, 0 AS position, 'result_id' AS column_name, 'string' AS data_type, COUNT(result_id) AS non_null, COUNT(*) AS row_count FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 1 AS position, 'patient_id' AS column_name, 'string' AS data_type, COUNT(patient_id) AS non_null, COUNT(*) AS row_count FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 2 AS position, 'test_name' AS column_name, 'string' AS data_type, COUNT(test_name) AS non_null, COUNT(*) AS row_count FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 3 AS position, 'test_date' AS column_name, 'string' AS data_type, COUNT(test_date) AS non_null, COUNT(*) AS row_count FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 4 AS position, 'test_result' AS column_name, 'string' AS data_type, COUNT(test_result) AS non_null, COUNT(*) AS row_count FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 5 AS position, 'reference_range' AS column_name, 'string' AS data_type, COUNT(reference_range) AS non_null, COUNT(*) AS row_count FROM lab_results
UNION ALL
SELECT 'clinical_trials' AS table_name, 0 AS position, 'trial_id' AS column_name, 'string' AS data_type, COUNT(trial_id) AS non_null, COUNT(*) AS row_count FROM clinical_trials
UNION ALL
SELECT 'clinical_trials' AS table_name, 1 AS position, 'trial_name' AS column_name, 'string' AS data_type, COUNT(trial_name) AS non_null, COUNT(*) AS row_count FROM clinical_trials
UNION ALL
SELECT 'clinical_trials' AS table_name, 2 AS position, 'principal_investigator' AS column_name, 'string' AS data_type, COUNT(principal_investigator) AS non_null, COUNT(*) AS row_count FROM clinical_trials
UNION ALL
SELECT 'clinical_trials' AS table_name, 3 AS position, 'start_date' AS column_name, 'string' AS data_type, COUNT(start_date) AS non_null, COUNT(*) AS row_count FROM clinical_trials
UNION ALL
SELECT 'clinical_trials' AS table_name, 4 AS position, 'end_date' AS column_name, 'string' AS data_type, COUNT(end_date) AS non_null, COUNT(*) AS row_count FROM clinical_trials
UNION ALL
SELECT 'clinical_trials' AS table_name, 5 AS position, 'trial_description' AS column_name, 'string' AS data_type, COUNT(trial_description) AS non_null, COUNT(*) AS row_count FROM clinical_trials
UNION ALL
SELECT 'trial_participants' AS table_name, 0 AS position, 'participant_id' AS column_name, 'string' AS data_type, COUNT(participant_id) AS non_null, COUNT(*) AS row_count FROM trial_participants
UNION ALL
SELECT 'trial_participants' AS table_name, 1 AS position, 'trial_id' AS column_name, 'string' AS data_type, COUNT(trial_id) AS non_null, COUNT(*) AS row_count FROM trial_participants
UNION ALL
SELECT 'trial_participants' AS table_name, 2 AS position, 'patient_id' AS column_name, 'string' AS data_type, COUNT(patient_id) AS non_null, COUNT(*) AS row_count FROM trial_participants
UNION ALL
SELECT 'trial_participants' AS table_name, 3 AS position, 'enrollment_date' AS column_name, 'string' AS data_type, COUNT(enrollment_date) AS non_null, COUNT(*) AS row_count FROM trial_participants
UNION ALL
SELECT 'trial_participants' AS table_name, 4 AS position, 'participant_status' AS column_name, 'string' AS data_type, COUNT(participant_status) AS non_null, COUNT(*) AS row_count FROM trial_participants

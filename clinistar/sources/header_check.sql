-- Current files whose header differs from their table's declared columns.
WITH current AS (
  SELECT file_path, arg_max(table_name, delivery_seq) AS table_name, arg_max(content, delivery_seq) AS content
  FROM landed_files GROUP BY file_path
),
headers AS (
  SELECT file_path, table_name,
         string_split(regexp_replace(split_part(content, chr(10), 1), chr(13) || '$', ''), ',') AS header_columns,
         CASE table_name
    WHEN 'patients_data' THEN ['patient_id', 'first_name', 'last_name', 'date_of_birth', 'gender', 'ethnicity', 'address', 'contact_number']
    WHEN 'medical_records' THEN ['record_id', 'patient_id', 'admission_date', 'discharge_date', 'diagnosis', 'treatment_description', 'prescribed_medications']
    WHEN 'imaging_results' THEN ['result_id', 'patient_id', 'imaging_type', 'imaging_date', 'image_url', 'findings']
    WHEN 'lab_results' THEN ['result_id', 'patient_id', 'test_name', 'test_date', 'test_result', 'reference_range']
    WHEN 'clinical_trials' THEN ['trial_id', 'trial_name', 'principal_investigator', 'start_date', 'end_date', 'trial_description']
    WHEN 'trial_participants' THEN ['participant_id', 'trial_id', 'patient_id', 'enrollment_date', 'participant_status']
  END AS declared
  FROM current
)
SELECT file_path, table_name, header_columns,
       CASE
         WHEN NOT list_has_all(header_columns, declared) THEN 'missing'
         WHEN NOT list_has_all(declared, header_columns) THEN 'extra'
         WHEN header_columns <> declared THEN 'reordered'
       END AS problem
FROM headers
WHERE declared IS NOT NULL AND header_columns <> declared

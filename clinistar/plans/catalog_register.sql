-- Rows read through each of the 21 catalog entries.
WITH counts AS (
  SELECT 'patient_dim' AS table_name, COUNT(*) AS row_count FROM patients_data
UNION ALL
  SELECT 'test_dim', COUNT(*) FROM (SELECT DISTINCT test_name, test_date, test_result FROM lab_results)
UNION ALL
  SELECT 'treatment_dim', COUNT(*) FROM (SELECT DISTINCT treatment_description, prescribed_medications, diagnosis FROM medical_records)
UNION ALL
  SELECT 'imaging_dim', COUNT(*) FROM (SELECT DISTINCT imaging_type, imaging_date, image_url FROM imaging_results)
UNION ALL
  SELECT 'trial_dim', COUNT(*) FROM (SELECT DISTINCT trial_name, principal_investigator, trial_description FROM clinical_trials)
UNION ALL
  SELECT 'participant_dim', COUNT(*) FROM (SELECT DISTINCT enrollment_date, participant_status FROM trial_participants)
UNION ALL
  SELECT 'fact_table', COUNT(*) FROM (
  SELECT r.record_id, r.patient_id, i.imaging_type, c.trial_name, l.test_name, r.treatment_description,
         c.start_date, c.end_date, tp.enrollment_date, r.admission_date, r.discharge_date
  FROM medical_records r
  JOIN patients_data p ON p.patient_id = r.patient_id
  JOIN imaging_results i ON i.patient_id = r.patient_id
  JOIN lab_results l ON l.patient_id = r.patient_id
  JOIN trial_participants tp ON tp.patient_id = r.patient_id
  JOIN clinical_trials c ON c.trial_id = tp.trial_id
  )
)
SELECT CASE WHEN f.format = 'csv' THEN counts.table_name ELSE counts.table_name || '_' || f.format END AS table_name,
       f.format, counts.row_count
FROM counts JOIN (SELECT 'csv' AS format UNION ALL SELECT 'parquet' UNION ALL SELECT 'json') f ON TRUE

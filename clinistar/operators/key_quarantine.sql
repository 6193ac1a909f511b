-- Admissions failing the key checks, first failing check as the reason.
SELECT record_id, patient_id, admission_date, discharge_date, diagnosis, treatment_description, prescribed_medications, reason FROM (
  SELECT record_id, patient_id, admission_date, discharge_date, diagnosis, treatment_description, prescribed_medications,
         CASE
           WHEN record_id IS NULL THEN 'null_record_id'
           WHEN patient_id IS NULL THEN 'null_patient_id'
           WHEN patient_id NOT IN (SELECT patient_id FROM patients_data WHERE patient_id IS NOT NULL) THEN 'unknown_patient'
         END AS reason
  FROM medical_records
) WHERE reason IS NOT NULL

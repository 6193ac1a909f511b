-- Admissions with their patient registration rows.
SELECT r.patient_id, r.record_id, r.admission_date, r.discharge_date, r.diagnosis, r.treatment_description,
       r.prescribed_medications, p.first_name, p.last_name, p.date_of_birth, p.gender, p.ethnicity, p.address,
       p.contact_number
FROM medical_records r JOIN patients_data p ON p.patient_id = r.patient_id

-- Lab-join rows with every enrolment of the patient.
SELECT r.patient_id, r.record_id, r.admission_date, r.discharge_date, r.diagnosis, r.treatment_description,
       r.prescribed_medications, p.first_name, p.last_name, p.date_of_birth, p.gender, p.ethnicity, p.address,
       p.contact_number,
       i.result_id AS imaging_result_id, i.imaging_type, i.imaging_date, i.image_url, i.findings,
       l.result_id AS lab_result_id, l.test_name, l.test_date, l.test_result, l.reference_range,
       tp.participant_id, tp.trial_id, tp.enrollment_date, tp.participant_status
FROM medical_records r JOIN patients_data p ON p.patient_id = r.patient_id
JOIN imaging_results i ON i.patient_id = r.patient_id
JOIN lab_results l ON l.patient_id = r.patient_id
JOIN trial_participants tp ON tp.patient_id = r.patient_id

-- Distinct rows of the fact table over its eleven columns.
SELECT DISTINCT r.record_id, r.patient_id, i.imaging_type, c.trial_name, l.test_name, r.treatment_description,
       c.start_date, c.end_date, tp.enrollment_date, r.admission_date, r.discharge_date
FROM medical_records r
JOIN patients_data p ON p.patient_id = r.patient_id
JOIN imaging_results i ON i.patient_id = r.patient_id
JOIN lab_results l ON l.patient_id = r.patient_id
JOIN trial_participants tp ON tp.patient_id = r.patient_id
JOIN clinical_trials c ON c.trial_id = tp.trial_id

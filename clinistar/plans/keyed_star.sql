SELECT r.record_id, r.patient_id, l.test_name, l.test_date, l.test_result,
       r.treatment_description, r.prescribed_medications, r.diagnosis,
       i.imaging_type, i.imaging_date, i.image_url,
       c.trial_name, c.principal_investigator, tp.enrollment_date, tp.participant_status
FROM medical_records r
JOIN patients_data p ON p.patient_id = r.patient_id
JOIN imaging_results i ON i.patient_id = r.patient_id
JOIN lab_results l ON l.patient_id = r.patient_id
JOIN trial_participants tp ON tp.patient_id = r.patient_id
JOIN clinical_trials c ON c.trial_id = tp.trial_id

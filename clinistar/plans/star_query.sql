-- Per trial name and gender: distinct patients and non-null admissions in the fact.
WITH fact AS (
  SELECT r.record_id, r.patient_id, c.trial_name
  FROM medical_records r
JOIN patients_data p ON p.patient_id = r.patient_id
JOIN imaging_results i ON i.patient_id = r.patient_id
JOIN lab_results l ON l.patient_id = r.patient_id
JOIN trial_participants tp ON tp.patient_id = r.patient_id
JOIN clinical_trials c ON c.trial_id = tp.trial_id
)
SELECT fact.trial_name, d.gender,
       COUNT(DISTINCT fact.patient_id) AS patients,
       COUNT(DISTINCT fact.record_id) AS admissions
FROM fact JOIN patients_data d ON d.patient_id = fact.patient_id
GROUP BY fact.trial_name, d.gender

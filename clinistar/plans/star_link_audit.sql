-- Per fact-to-dimension link: distinct fact values, unmatched, multi-matched, joined rows.
WITH fact AS (
  SELECT r.record_id, r.patient_id, i.imaging_type, c.trial_name, l.test_name, r.treatment_description,
         c.start_date, c.end_date, tp.enrollment_date, r.admission_date, r.discharge_date
  FROM medical_records r
  JOIN patients_data p ON p.patient_id = r.patient_id
  JOIN imaging_results i ON i.patient_id = r.patient_id
  JOIN lab_results l ON l.patient_id = r.patient_id
  JOIN trial_participants tp ON tp.patient_id = r.patient_id
  JOIN clinical_trials c ON c.trial_id = tp.trial_id
)
SELECT 'patient_id' AS fact_column, 'patient_dim' AS dim_table,
       COUNT(*) AS fact_values,
       COUNT(*) FILTER (WHERE d.n IS NULL) AS unmatched,
       COUNT(*) FILTER (WHERE d.n > 1) AS multi,
       COALESCE(SUM(f.n * COALESCE(d.n, 0)), 0) AS joined_rows
FROM (SELECT patient_id AS v, COUNT(*) AS n FROM fact WHERE patient_id IS NOT NULL GROUP BY 1) f
LEFT JOIN (SELECT patient_id AS v, COUNT(*) AS n FROM (SELECT * FROM patients_data) GROUP BY 1) d ON d.v = f.v
UNION ALL
SELECT 'test_name' AS fact_column, 'test_dim' AS dim_table,
       COUNT(*) AS fact_values,
       COUNT(*) FILTER (WHERE d.n IS NULL) AS unmatched,
       COUNT(*) FILTER (WHERE d.n > 1) AS multi,
       COALESCE(SUM(f.n * COALESCE(d.n, 0)), 0) AS joined_rows
FROM (SELECT test_name AS v, COUNT(*) AS n FROM fact WHERE test_name IS NOT NULL GROUP BY 1) f
LEFT JOIN (SELECT test_name AS v, COUNT(*) AS n FROM (SELECT DISTINCT test_name, test_date, test_result FROM lab_results) GROUP BY 1) d ON d.v = f.v
UNION ALL
SELECT 'treatment_description' AS fact_column, 'treatment_dim' AS dim_table,
       COUNT(*) AS fact_values,
       COUNT(*) FILTER (WHERE d.n IS NULL) AS unmatched,
       COUNT(*) FILTER (WHERE d.n > 1) AS multi,
       COALESCE(SUM(f.n * COALESCE(d.n, 0)), 0) AS joined_rows
FROM (SELECT treatment_description AS v, COUNT(*) AS n FROM fact WHERE treatment_description IS NOT NULL GROUP BY 1) f
LEFT JOIN (SELECT treatment_description AS v, COUNT(*) AS n FROM (SELECT DISTINCT treatment_description, prescribed_medications, diagnosis FROM medical_records) GROUP BY 1) d ON d.v = f.v
UNION ALL
SELECT 'imaging_type' AS fact_column, 'imaging_dim' AS dim_table,
       COUNT(*) AS fact_values,
       COUNT(*) FILTER (WHERE d.n IS NULL) AS unmatched,
       COUNT(*) FILTER (WHERE d.n > 1) AS multi,
       COALESCE(SUM(f.n * COALESCE(d.n, 0)), 0) AS joined_rows
FROM (SELECT imaging_type AS v, COUNT(*) AS n FROM fact WHERE imaging_type IS NOT NULL GROUP BY 1) f
LEFT JOIN (SELECT imaging_type AS v, COUNT(*) AS n FROM (SELECT DISTINCT imaging_type, imaging_date, image_url FROM imaging_results) GROUP BY 1) d ON d.v = f.v
UNION ALL
SELECT 'trial_name' AS fact_column, 'trial_dim' AS dim_table,
       COUNT(*) AS fact_values,
       COUNT(*) FILTER (WHERE d.n IS NULL) AS unmatched,
       COUNT(*) FILTER (WHERE d.n > 1) AS multi,
       COALESCE(SUM(f.n * COALESCE(d.n, 0)), 0) AS joined_rows
FROM (SELECT trial_name AS v, COUNT(*) AS n FROM fact WHERE trial_name IS NOT NULL GROUP BY 1) f
LEFT JOIN (SELECT trial_name AS v, COUNT(*) AS n FROM (SELECT DISTINCT trial_name, principal_investigator, trial_description FROM clinical_trials) GROUP BY 1) d ON d.v = f.v
UNION ALL
SELECT 'enrollment_date' AS fact_column, 'participant_dim' AS dim_table,
       COUNT(*) AS fact_values,
       COUNT(*) FILTER (WHERE d.n IS NULL) AS unmatched,
       COUNT(*) FILTER (WHERE d.n > 1) AS multi,
       COALESCE(SUM(f.n * COALESCE(d.n, 0)), 0) AS joined_rows
FROM (SELECT enrollment_date AS v, COUNT(*) AS n FROM fact WHERE enrollment_date IS NOT NULL GROUP BY 1) f
LEFT JOIN (SELECT enrollment_date AS v, COUNT(*) AS n FROM (SELECT DISTINCT enrollment_date, participant_status FROM trial_participants) GROUP BY 1) d ON d.v = f.v

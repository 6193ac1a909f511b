-- Per patient of medical_records: the row counts that multiply into the fact.
WITH r AS (SELECT patient_id, COUNT(*) AS n FROM medical_records WHERE patient_id IS NOT NULL GROUP BY patient_id),
p AS (SELECT patient_id, COUNT(*) AS n FROM patients_data WHERE patient_id IS NOT NULL GROUP BY patient_id),
i AS (SELECT patient_id, COUNT(*) AS n FROM imaging_results WHERE patient_id IS NOT NULL GROUP BY patient_id),
l AS (SELECT patient_id, COUNT(*) AS n FROM lab_results WHERE patient_id IS NOT NULL GROUP BY patient_id),
t AS (
  SELECT tp.patient_id, COUNT(*) AS n
  FROM trial_participants tp JOIN clinical_trials c ON c.trial_id = tp.trial_id
  WHERE tp.patient_id IS NOT NULL
  GROUP BY tp.patient_id
),
fanout AS (
  SELECT r.patient_id,
         r.n AS records,
         COALESCE(p.n, 0) AS patient_rows,
         COALESCE(i.n, 0) AS images,
         COALESCE(l.n, 0) AS labs,
         COALESCE(t.n, 0) AS trial_links,
         r.n * COALESCE(p.n, 0) * COALESCE(i.n, 0) * COALESCE(l.n, 0) * COALESCE(t.n, 0) AS fact_rows
  FROM r
  LEFT JOIN p ON p.patient_id = r.patient_id
  LEFT JOIN i ON i.patient_id = r.patient_id
  LEFT JOIN l ON l.patient_id = r.patient_id
  LEFT JOIN t ON t.patient_id = r.patient_id
)
SELECT * FROM fanout

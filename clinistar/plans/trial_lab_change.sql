-- Per enrolment and test: mean value on the last day up to enrolment, and on the latest day after it.
WITH enrolments AS (
  SELECT DISTINCT participant_id, trial_id, patient_id,
       CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE)
            WHEN regexp_full_match(enrollment_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN TRY_CAST(enrollment_date[7:10] || '-' || enrollment_date[1:2] || '-' || enrollment_date[4:5] AS DATE) END AS enrollment_date
  FROM trial_participants WHERE trial_id IN (SELECT trial_id FROM clinical_trials)
), results AS (
  SELECT patient_id, LOWER(TRIM(test_name, ' ')) AS test, CAST(test_result AS DOUBLE) AS value,
       CASE WHEN regexp_full_match(test_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(test_date AS DATE)
            WHEN regexp_full_match(test_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN TRY_CAST(test_date[7:10] || '-' || test_date[1:2] || '-' || test_date[4:5] AS DATE) END AS day
  FROM (SELECT DISTINCT * FROM lab_results) WHERE regexp_full_match(test_result, '[0-9]+([.][0-9]+)?')
), daily AS (
  SELECT patient_id, test, day, AVG(value) AS value FROM results WHERE day IS NOT NULL GROUP BY ALL
)
SELECT participant_id, trial_id, patient_id, enrollment_date, test,
       MAX(day) FILTER (day <= enrollment_date) AS baseline_date,
       ARG_MAX(value, day) FILTER (day <= enrollment_date) AS baseline_value,
       MAX(day) FILTER (day > enrollment_date) AS latest_date,
       ARG_MAX(value, day) FILTER (day > enrollment_date) AS latest_value
FROM enrolments JOIN daily USING (patient_id) WHERE enrollment_date IS NOT NULL
GROUP BY participant_id, trial_id, patient_id, enrollment_date, test

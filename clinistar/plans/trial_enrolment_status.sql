-- Per trial name and participant status: distinct enrolments and patients in known trials.
SELECT c.trial_name, tp.participant_status,
       COUNT(DISTINCT tp.participant_id) AS enrolments,
       COUNT(DISTINCT tp.patient_id) AS patients
FROM trial_participants tp JOIN clinical_trials c ON c.trial_id = tp.trial_id
GROUP BY c.trial_name, tp.participant_status

-- Per date column: ISO, US, invalid and null values, before parsing.
SELECT 'patients_data' AS table_name, 'date_of_birth' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date_of_birth IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE (regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL)) AS iso,
       COUNT(*) FILTER (WHERE (regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(date_of_birth, '%m/%d/%Y') IS NOT NULL)) AS us,
       COUNT(*) FILTER (WHERE date_of_birth IS NOT NULL AND NOT (regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(date_of_birth, '%m/%d/%Y') IS NOT NULL)) AS invalid
FROM patients_data
UNION ALL
SELECT 'medical_records' AS table_name, 'admission_date' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE admission_date IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE (regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(admission_date, '%Y-%m-%d') IS NOT NULL)) AS iso,
       COUNT(*) FILTER (WHERE (regexp_full_match(admission_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(admission_date, '%m/%d/%Y') IS NOT NULL)) AS us,
       COUNT(*) FILTER (WHERE admission_date IS NOT NULL AND NOT (regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(admission_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(admission_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(admission_date, '%m/%d/%Y') IS NOT NULL)) AS invalid
FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 'discharge_date' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE discharge_date IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE (regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(discharge_date, '%Y-%m-%d') IS NOT NULL)) AS iso,
       COUNT(*) FILTER (WHERE (regexp_full_match(discharge_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(discharge_date, '%m/%d/%Y') IS NOT NULL)) AS us,
       COUNT(*) FILTER (WHERE discharge_date IS NOT NULL AND NOT (regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(discharge_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(discharge_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(discharge_date, '%m/%d/%Y') IS NOT NULL)) AS invalid
FROM medical_records
UNION ALL
SELECT 'imaging_results' AS table_name, 'imaging_date' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE imaging_date IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE (regexp_full_match(imaging_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(imaging_date, '%Y-%m-%d') IS NOT NULL)) AS iso,
       COUNT(*) FILTER (WHERE (regexp_full_match(imaging_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(imaging_date, '%m/%d/%Y') IS NOT NULL)) AS us,
       COUNT(*) FILTER (WHERE imaging_date IS NOT NULL AND NOT (regexp_full_match(imaging_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(imaging_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(imaging_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(imaging_date, '%m/%d/%Y') IS NOT NULL)) AS invalid
FROM imaging_results
UNION ALL
SELECT 'lab_results' AS table_name, 'test_date' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE test_date IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE (regexp_full_match(test_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(test_date, '%Y-%m-%d') IS NOT NULL)) AS iso,
       COUNT(*) FILTER (WHERE (regexp_full_match(test_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(test_date, '%m/%d/%Y') IS NOT NULL)) AS us,
       COUNT(*) FILTER (WHERE test_date IS NOT NULL AND NOT (regexp_full_match(test_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(test_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(test_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(test_date, '%m/%d/%Y') IS NOT NULL)) AS invalid
FROM lab_results
UNION ALL
SELECT 'clinical_trials' AS table_name, 'start_date' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE start_date IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL)) AS iso,
       COUNT(*) FILTER (WHERE (regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(start_date, '%m/%d/%Y') IS NOT NULL)) AS us,
       COUNT(*) FILTER (WHERE start_date IS NOT NULL AND NOT (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(start_date, '%m/%d/%Y') IS NOT NULL)) AS invalid
FROM clinical_trials
UNION ALL
SELECT 'clinical_trials' AS table_name, 'end_date' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE end_date IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL)) AS iso,
       COUNT(*) FILTER (WHERE (regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(end_date, '%m/%d/%Y') IS NOT NULL)) AS us,
       COUNT(*) FILTER (WHERE end_date IS NOT NULL AND NOT (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(end_date, '%m/%d/%Y') IS NOT NULL)) AS invalid
FROM clinical_trials
UNION ALL
SELECT 'trial_participants' AS table_name, 'enrollment_date' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE enrollment_date IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE (regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(enrollment_date, '%Y-%m-%d') IS NOT NULL)) AS iso,
       COUNT(*) FILTER (WHERE (regexp_full_match(enrollment_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(enrollment_date, '%m/%d/%Y') IS NOT NULL)) AS us,
       COUNT(*) FILTER (WHERE enrollment_date IS NOT NULL AND NOT (regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(enrollment_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(enrollment_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(enrollment_date, '%m/%d/%Y') IS NOT NULL)) AS invalid
FROM trial_participants

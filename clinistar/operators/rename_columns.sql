-- Lab results with result_id renamed.
SELECT result_id AS lab_result_id, patient_id, test_name, test_date, test_result, reference_range FROM lab_results

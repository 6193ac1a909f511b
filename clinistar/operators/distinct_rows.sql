-- Distinct lab (name, date, result) triples; nulls equal.
SELECT DISTINCT test_name, test_date, test_result FROM lab_results

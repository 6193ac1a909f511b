-- Read back from gzip CSV: the admissions unchanged.
SELECT * FROM medical_records

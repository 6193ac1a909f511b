-- patient_dim read through a table discovered from its Parquet files.
SELECT * FROM patients_data

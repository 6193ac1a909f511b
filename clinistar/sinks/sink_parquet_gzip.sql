-- Read back from gzip Parquet: the lab results unchanged.
SELECT * FROM lab_results

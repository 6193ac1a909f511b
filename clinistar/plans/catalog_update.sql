-- Every patient row twice: first without contact_number, then with it.
SELECT patient_id, first_name, last_name, date_of_birth, gender, ethnicity, address, CAST(NULL AS VARCHAR) AS contact_number
FROM patients_data
UNION ALL
SELECT patient_id, first_name, last_name, date_of_birth, gender, ethnicity, address, contact_number FROM patients_data

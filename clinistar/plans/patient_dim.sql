-- Every registration row, not deduplicated.
SELECT patient_id, first_name, last_name, date_of_birth, gender, ethnicity, address, contact_number
FROM patients_data

-- Three admission columns, every row kept.
SELECT treatment_description, prescribed_medications, diagnosis FROM medical_records

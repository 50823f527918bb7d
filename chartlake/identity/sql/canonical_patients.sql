SELECT * EXCLUDE (line_no) FROM standardized_patients
WHERE source_patient_id <> ''
QUALIFY row_number() OVER (PARTITION BY patient_key ORDER BY line_no) = 1

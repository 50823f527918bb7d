SELECT (row_number() OVER (ORDER BY recorded_at DESC, consent_id DESC))::INT AS list_rank, *
FROM gold_consent WHERE master_patient_id IS NOT NULL
QUALIFY list_rank <= 200

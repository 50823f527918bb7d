SELECT consent_id, master_patient_id, sha256(split_part(founder_key, '_', 1) || '|' || founder_key) AS patient_uuid,
       nullif(full_name, '') AS name, purpose, granted, recorded_at
FROM consent_log LEFT JOIN resolve_identities USING (patient_key) LEFT JOIN master_patients USING (master_patient_id)

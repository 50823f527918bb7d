SELECT master_patient_id, purpose, full_name, consent_id, recorded_at
FROM gold_consent JOIN master_patients USING (master_patient_id)
WHERE purpose IN ('api_access', 'research', 'analytics')
QUALIFY row_number() OVER (PARTITION BY master_patient_id, purpose ORDER BY recorded_at DESC, consent_id DESC) = 1
    AND granted

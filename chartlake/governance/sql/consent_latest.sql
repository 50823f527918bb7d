SELECT patient_key, purpose, consent_id, granted, recorded_at FROM consent_log
WHERE purpose IN ('api_access', 'research', 'analytics')
QUALIFY row_number() OVER (PARTITION BY patient_key, purpose ORDER BY recorded_at DESC, consent_id DESC) = 1

SELECT * FROM (
    SELECT patient_key, purpose, master_patient_id, consent_id, granted,
           first(consent_id) OVER newest AS ruling_consent_id, first(granted) OVER newest AS ruling_granted
    FROM consent_latest JOIN resolve_identities USING (patient_key)
    WINDOW newest AS (PARTITION BY master_patient_id, purpose ORDER BY recorded_at DESC, consent_id DESC))
WHERE granted != ruling_granted

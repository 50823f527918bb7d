WITH links AS (
    SELECT master_patient_id, list(struct_pack(source_system, source_patient_id, match_method, match_score)
                                   ORDER BY source_system, source_patient_id) AS identity_links
    FROM resolve_identities GROUP BY master_patient_id
), history AS (
    SELECT master_patient_id, list(struct_pack(consent_id, purpose, granted, recorded_at)
                                   ORDER BY recorded_at DESC, consent_id DESC) AS consents
    FROM gold_consent GROUP BY master_patient_id
)
SELECT * EXCLUDE (founder_key, record_count)
FROM master_patients JOIN links USING (master_patient_id) JOIN history USING (master_patient_id)
WHERE master_patient_id IN (SELECT master_patient_id FROM consented_patients WHERE purpose = 'api_access')

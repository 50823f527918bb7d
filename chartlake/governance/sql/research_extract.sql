SELECT master_patient_id, patient_uuid, encounter_id, diagnosis_code, admission_date, visit_type, gender, age_tranche,
       mortality
FROM gold_events e JOIN resolve_identities ON patient_key = e.source_patient_id
WHERE master_patient_id IN (SELECT master_patient_id FROM consented_patients WHERE purpose = 'research')

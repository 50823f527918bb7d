-- The cross-reference without its id, which is any unique number.
SELECT c.source_system, c.source_patient_id AS source_record_id,
       coalesce(nullif(cin, ''), nullif(full_name, '')) AS source_identifier,
       substr(master_patient_id, 5)::BIGINT AS master_patient_id
FROM canonical_patients c JOIN resolve_identities USING (patient_key)

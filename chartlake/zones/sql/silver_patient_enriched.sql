SELECT p.* REPLACE (match_method <> 'new_master' AS is_duplicate), master_patient_id, match_method, match_score
FROM silver_patient p LEFT JOIN resolve_identities ON patient_key = p.source_patient_id

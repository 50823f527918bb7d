SELECT master_patient_id, ground_truth_id, count(*) AS records,
       (sum(count(*)) OVER (PARTITION BY master_patient_id))::BIGINT AS master_records,
       (sum(count(*)) OVER (PARTITION BY ground_truth_id))::BIGINT AS person_records,
       master_records > records AS is_mixed, person_records > records AS is_split
FROM resolve_identities JOIN identity_labels USING (patient_key)
GROUP BY master_patient_id, ground_truth_id

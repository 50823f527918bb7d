SELECT 'raw_patient_record' AS table_name, count(*) AS first_count, count(*) AS second_count,
       NULL::BIGINT AS master_count, NULL::BIGINT AS orphan_count
FROM raw_patient_records
UNION ALL
SELECT 'master_patient', count(*), count(*), count(DISTINCT master_patient_id), 0 FROM master_patients
UNION ALL
SELECT 'patient_identity_map', count(*), count(*), count(DISTINCT master_patient_id), 0 FROM resolve_identities
UNION ALL
SELECT table_name, count(line_no), count(line_no), count(DISTINCT master_patient_id), 0
FROM (VALUES ('pharmacy', 'medicine_purchase'), ('consultation', 'patient_consultation'), ('imaging', 'imaging_exam'))
     t(source_system, table_name)
LEFT JOIN care_records_linked USING (source_system)
GROUP BY table_name

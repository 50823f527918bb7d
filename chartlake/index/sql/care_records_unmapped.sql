SELECT DISTINCT line_no, c.source_system, source_file, record_id, patient_ref,
       CASE WHEN record_id IS NULL OR record_id = '' THEN 'no_record_id'
            WHEN patient_ref IS NULL OR patient_ref = '' THEN 'no_patient_ref'
            WHEN patient_key IS NULL THEN 'unknown_patient' END AS reason
FROM care_records c
LEFT JOIN canonical_patients p ON p.source_system = c.source_system AND source_patient_id = patient_ref
WHERE reason IS NOT NULL

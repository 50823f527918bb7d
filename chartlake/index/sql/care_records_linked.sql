SELECT c.source_system, record_id AS source_record_id, master_patient_id, source_patient_id, line_no, item, quantity,
       record_date
FROM care_records c JOIN resolve_identities r ON r.source_system = c.source_system AND source_patient_id = patient_ref
WHERE record_id <> ''
QUALIFY row_number() OVER (PARTITION BY c.source_system, record_id ORDER BY line_no) = 1

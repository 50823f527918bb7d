SELECT DISTINCT sha256('clinic|clinic_' || patient_id) AS patient_uuid, nullif(diagnosis, '') AS diagnosis,
       nullif(diagnosis_code, '') AS diagnosis_code, nullif(category, '') AS category, nullif(code, '') AS code,
       nullif(info, '') AS info, nullif(name, '') AS name, 'diagnoses' AS _source_table, 'clinic' AS _source_system
FROM clinic_diagnoses WHERE patient_id IS NOT NULL

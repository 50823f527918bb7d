SELECT DISTINCT sha256('clinic|clinic_' || patient_id) AS patient_uuid, mortality, parity, gravida, live_births,
       'observations' AS _source_table, 'clinic' AS _source_system
FROM clinic_observations WHERE patient_id IS NOT NULL

SELECT patient_uuid, source_patient_id, p.name, gender, birth_date, age, age_tranche, encounter_id, admission_date,
       discharge_date, visit_type, diagnosis_code, category, diagnosis, mortality, parity, gravida, live_births
FROM silver_encounter LEFT JOIN aged_patients p USING (patient_uuid)
LEFT JOIN silver_condition USING (patient_uuid) LEFT JOIN silver_observation USING (patient_uuid)
QUALIFY row_number() OVER (PARTITION BY patient_uuid, encounter_id, diagnosis_code ORDER BY
    admission_date DESC NULLS LAST, discharge_date DESC NULLS LAST, visit_type DESC NULLS LAST,
    source_patient_id DESC NULLS LAST, p.name DESC NULLS LAST, gender DESC NULLS LAST, birth_date DESC NULLS LAST,
    category DESC NULLS LAST, diagnosis DESC NULLS LAST, mortality DESC NULLS LAST, parity DESC NULLS LAST,
    gravida DESC NULLS LAST, live_births DESC NULLS LAST) = 1

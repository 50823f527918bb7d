SELECT patient_id, d.id, diagnosis_code, diagnosis, mortality, parity, gravida, live_births
FROM clinic_diagnoses d FULL JOIN clinic_observations USING (patient_id)

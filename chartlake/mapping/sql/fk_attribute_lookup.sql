SELECT c.*, sha256('clinic|clinic_' || p.id) AS patient_uuid, name AS patient_name, birth_date AS birth_text, email
FROM (SELECT 'visits' AS table_name, id, patient_id FROM clinic_visits
      UNION ALL SELECT 'diagnoses', id, patient_id FROM clinic_diagnoses
      UNION ALL SELECT 'observations', id, patient_id FROM clinic_observations) c
LEFT JOIN clinic_patients p ON p.id = patient_id

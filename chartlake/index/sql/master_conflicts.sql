SELECT master_patient_id, field_name, count(DISTINCT value) AS distinct_values, count(*) AS records,
       min(value) AS lowest_value, max(value) AS highest_value
FROM (SELECT patient_key, 'cin' AS field_name, cin AS value FROM canonical_patients
      UNION ALL SELECT patient_key, 'gender', gender FROM canonical_patients)
JOIN resolve_identities USING (patient_key)
WHERE value != ''
GROUP BY master_patient_id, field_name HAVING count(DISTINCT value) > 1

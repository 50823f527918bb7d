WITH packed AS (
    SELECT 'pharmacy' AS source_system, line_no, to_json(t) AS everything FROM pharmacy_patients t
    UNION ALL SELECT 'consultation', line_no, to_json(t) FROM consultation_patients t
    UNION ALL SELECT 'imaging', line_no, to_json(t) FROM imaging_patients t
    UNION ALL SELECT 'clinic', id, to_json(t) FROM clinic_patients t
)
SELECT source_system, local_id AS source_patient_id,
       json_merge_patch('{}', everything, '{"line_no": null}')::VARCHAR AS payload,
       len(json_keys(payload))::INT AS field_count, name AS name_text, birth AS birth_text
FROM delivered_patients JOIN packed USING (source_system, line_no)
WHERE local_id <> ''
QUALIFY row_number() OVER (PARTITION BY source_system, local_id ORDER BY line_no) = 1

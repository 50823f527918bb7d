WITH delivered AS (
    SELECT source_system, 'patients' AS source_table, local_id AS id FROM delivered_patients
    UNION ALL SELECT source_system, 'care_records', patient_ref FROM care_records
    UNION ALL SELECT 'clinic', table_name, patient_id::VARCHAR FROM fk_attribute_lookup
), kept AS (
    SELECT _source_system AS source_system, _source_table AS source_table, count(*) AS kept_rows FROM (
        SELECT _source_system, _source_table FROM silver_patient
        UNION ALL SELECT _source_system, _source_table FROM silver_encounter
        UNION ALL SELECT _source_system, _source_table FROM silver_condition
        UNION ALL SELECT _source_system, _source_table FROM silver_observation
    ) GROUP BY ALL
)
SELECT source_system, source_table, count(*) AS source_rows, count(*) FILTER (coalesce(id, '') = '') AS rejected_rows,
       source_rows - rejected_rows - coalesce(kept_rows, 0) AS merged_rows, coalesce(kept_rows, 0) AS silver_rows,
       if(silver_rows = source_rows, 'ok', 'warn') AS status
FROM delivered LEFT JOIN kept USING (source_system, source_table) GROUP BY source_system, source_table, kept_rows

-- For each system, every care column beside every text column of its export, compared exactly.
WITH care_cells AS (
    SELECT source_system, unnest(['record_id', 'patient_ref', 'item', 'quantity', 'record_date']) AS care_column,
           unnest([record_id, patient_ref, item, quantity, record_date]) AS value
    FROM care_records
), patient_cells AS (
    SELECT 'pharmacy' AS source_system, * FROM (UNPIVOT pharmacy_patients ON COLUMNS(* EXCLUDE (line_no)))
    UNION ALL SELECT 'consultation', * FROM (UNPIVOT consultation_patients ON COLUMNS(* EXCLUDE (line_no)))
    UNION ALL SELECT 'imaging', * FROM (UNPIVOT imaging_patients ON COLUMNS(* EXCLUDE (line_no)))
), care_values AS (SELECT source_system, care_column, value, count(*) AS care_rows FROM care_cells GROUP BY ALL),
patient_values AS (SELECT source_system, name AS patient_column, value, count(*) AS lines
    FROM patient_cells GROUP BY ALL)
SELECT source_system, care_column, patient_column, count(*) AS shared_values,
       sum(care_rows)::BIGINT AS partnered_care_rows, sum(care_rows * lines)::BIGINT AS pairs
FROM care_values JOIN patient_values USING (source_system, value) WHERE value <> '' GROUP BY ALL

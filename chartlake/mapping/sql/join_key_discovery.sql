WITH best AS (
    SELECT * FROM column_overlap
    QUALIFY row_number() OVER (PARTITION BY source_system ORDER BY shared_values DESC, care_column, patient_column) = 1
), systems AS (
    SELECT *, coalesce(shared_values >= 2, false) AS merges,
           (SELECT count(*) FROM care_records WHERE source_system = s.source_system) AS care_rows,
           (SELECT count(*) FROM delivered_patients WHERE source_system = s.source_system) AS export_lines
    FROM (SELECT unnest(['pharmacy', 'consultation', 'imaging']) AS source_system) s
    LEFT JOIN best USING (source_system)
)
SELECT source_system, if(merges, care_column, NULL) AS care_column, if(merges, patient_column, NULL) AS patient_column,
       coalesce(shared_values, 0) AS shared_values,
       care_rows + if(merges, pairs - partnered_care_rows, export_lines) AS merged_rows,
       if(merges, pairs, 0) AS matched_rows
FROM systems

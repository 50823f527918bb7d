WITH found AS (
    SELECT source_name, table_name,
           first(column_name ORDER BY list_position(['patient_id', 'id', 'id_patient', 'source_patient_id', 'client_id',
                 'patient_code', 'id_personne'], n) NULLS LAST, position) AS primary_key,
           arg_min(column_name, position) FILTER (n IN ('patient_id', 'id_patient') OR suffix(n, '_patient_id'))
               AS named,
           arg_min(column_name, position) FILTER (contains(n, 'patient') AND suffix(n, '_id')) AS loose
    FROM (SELECT *, lower(column_name) AS n FROM lake_type_map) GROUP BY source_name, table_name
)
SELECT source_name, table_name, primary_key, coalesce(nullif(declared_fk, ''), named, loose) AS patient_fk,
       CASE WHEN declared_fk <> '' THEN 'declared' WHEN named IS NOT NULL THEN 'named'
            WHEN loose IS NOT NULL THEN 'loose' END AS fk_rule
FROM found JOIN current_scans USING (source_name, table_name)

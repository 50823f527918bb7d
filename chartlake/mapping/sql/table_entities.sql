SELECT source_name, table_name, is_main,
       CASE WHEN declared_entity IN ('Patient', 'Encounter', 'Condition', 'Observation') THEN declared_entity
            WHEN is_main THEN 'Patient' END AS entity,
       CASE WHEN is_main THEN 'Patient'
            WHEN regexp_matches(lower(table_name), 'pathology|disease|diagnosis') THEN 'Condition'
            WHEN regexp_matches(lower(table_name), 'observation|measurement|death|register|maternity|family')
                THEN 'Observation'
            WHEN regexp_matches(lower(table_name), 'encounter|visit|consultation|admission|appointment')
                THEN 'Encounter'
            ELSE 'Patient' END AS guessed_entity
FROM current_scans

WITH picks AS (
    SELECT * FROM field_candidates
    WHERE is_configured
      AND (match_kind IN ('synonym', 'exact') OR (field_name = 'source_patient_id' AND lowered = 'uuid'))
    QUALIFY row_number() OVER (PARTITION BY source_name, table_name, field_name ORDER BY lowered = 'uuid', position) = 1
)
SELECT source_name, table_name, entity, field_name, column_name,
       if(row_number() OVER (PARTITION BY source_name, column_name ORDER BY is_main DESC, table_name, field_order) = 1,
          column_name, table_name || '.' || column_name) AS qualified_name
FROM picks

SELECT source_name, table_name, entity, field_name, column_name, lake_type, match_kind, score
FROM field_candidates
WHERE is_configured AND match_kind IS NOT NULL
  AND lowered NOT IN ('write_date', 'create_date', 'create_uid', 'write_uid')
  AND CASE kind WHEN 'date' THEN lake_type IN ('DATE', 'TIMESTAMP')
                WHEN 'int' THEN lake_type IN ('INT', 'BIGINT', 'SMALLINT') ELSE lake_type = 'STRING' END
QUALIFY row_number() OVER (PARTITION BY source_name, table_name, field_name
                           ORDER BY synonym_rank NULLS LAST, score DESC NULLS FIRST, position) = 1

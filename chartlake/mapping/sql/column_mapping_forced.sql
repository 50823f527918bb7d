WITH allowed AS (
    SELECT *, coalesce(contains(lower(data_type), kind), false) AS fits FROM field_candidates WHERE is_guessed
    QUALIFY fits OR NOT bool_or(fits) OVER (PARTITION BY source_name, table_name, field_name)
)
SELECT source_name, table_name, entity AS guessed_entity, field_name, column_name,
       if(synonym_rank IS NULL, a.similarity, NULL) AS similarity
FROM allowed a
QUALIFY row_number() OVER (PARTITION BY source_name, table_name, field_name
                           ORDER BY synonym_rank NULLS LAST, a.similarity DESC, position) = 1

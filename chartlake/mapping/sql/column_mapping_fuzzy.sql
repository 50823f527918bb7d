WITH picks AS (
    SELECT * FROM field_candidates WHERE is_configured AND match_kind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_name, table_name, field_name
                               ORDER BY synonym_rank NULLS LAST, score DESC NULLS FIRST, position) = 1
)
SELECT source_name, table_name, entity, field_name, column_name, match_kind, score,
       row_number() OVER (PARTITION BY source_name, table_name, position ORDER BY field_order) = 1 AS kept
FROM picks

WITH keys AS (
    SELECT source_name, table_name, position, column_name, split_part(fk, '.', 1) AS referenced_table,
           if(contains(fk, '.'), regexp_extract(fk, '(?s)\.(.*)', 1), 'id') AS referenced_column
    FROM current_entries WHERE fk <> ''
)
SELECT *, CASE
    WHEN NOT EXISTS (SELECT 1 FROM current_scans WHERE source_name = k.source_name AND table_name = k.referenced_table)
        THEN 'missing_table'
    WHEN NOT EXISTS (SELECT 1 FROM current_entries WHERE source_name = k.source_name AND table_name = k.referenced_table
                                                     AND column_name = k.referenced_column)
        THEN 'missing_column' ELSE 'ok' END AS status
FROM keys k

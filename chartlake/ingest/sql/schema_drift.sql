WITH readable AS (
    SELECT *, lag(scan_id) OVER (PARTITION BY source_name, table_name ORDER BY scanned_at, scan_id) AS previous_id
    FROM source_scans WHERE error_text IS NULL AND table_columns IS NOT NULL
), entries AS (
    SELECT scan_id, entry.name AS column_name, entry.data_type
    FROM (SELECT scan_id, unnest(table_columns) AS entry, generate_subscripts(table_columns, 1) AS place FROM readable)
    WHERE entry.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scan_id, entry.name ORDER BY place) = 1
), earlier AS (
    SELECT r.scan_id, column_name, data_type AS old_type, true AS was_there
    FROM readable r JOIN entries e ON e.scan_id = r.previous_id
), later AS (SELECT scan_id, column_name, data_type AS new_type, true AS is_there FROM entries)
SELECT scan_id, source_name, table_name, column_name,
       CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old_type, new_type
FROM earlier FULL JOIN later USING (scan_id, column_name) JOIN readable USING (scan_id)
WHERE previous_id IS NOT NULL AND (was_there IS NULL OR is_there IS NULL OR old_type IS DISTINCT FROM new_type)

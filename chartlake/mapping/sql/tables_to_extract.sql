WITH latest AS (
    SELECT * FROM source_scans
    QUALIFY row_number() OVER (PARTITION BY source_name, table_name ORDER BY scanned_at DESC, scan_id DESC) = 1
), reasons AS (
    SELECT source_name, table_name, if(is_main, 1, 2) AS rule FROM latest WHERE is_main OR is_listed
    UNION ALL
    SELECT source_name, referenced_table, 3 FROM foreign_key_catalog JOIN latest USING (source_name, table_name)
    WHERE is_main
)
SELECT source_name, table_name, ['main', 'listed', 'referenced'][min(rule)] AS reason, count(scan_id) > 0 AS readable
FROM reasons LEFT JOIN current_scans USING (source_name, table_name) GROUP BY source_name, table_name

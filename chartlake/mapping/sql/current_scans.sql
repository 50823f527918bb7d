-- The latest readable scan of each source table.
SELECT * FROM source_scans WHERE error_text IS NULL
QUALIFY row_number() OVER (PARTITION BY source_name, table_name ORDER BY scanned_at DESC, scan_id DESC) = 1

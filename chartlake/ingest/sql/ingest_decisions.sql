WITH remembering AS (
    SELECT *, (last_value(if(error_text IS NULL, [signature], NULL) IGNORE NULLS) OVER (
        PARTITION BY source_name, table_name ORDER BY scanned_at, scan_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))[1] AS remembered
    FROM source_scans
)
SELECT scan_id, source_name, table_name,
       CASE WHEN lower(ingest_mode) = 'full' THEN 'config:full'
            WHEN run_mode IS NULL OR lower(run_mode) IN ('full', '') THEN 'pipeline:full'
            WHEN lower(run_mode) = 'since' THEN 'pipeline:since'
            WHEN remembered IS NULL OR remembered = '' THEN 'initial'
            WHEN remembered = signature THEN 'unchanged' ELSE 'changed' END AS reason,
       reason <> 'unchanged' AS needs_extract, needs_extract AND error_text IS NULL AS is_batch
FROM remembering

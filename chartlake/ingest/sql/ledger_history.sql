SELECT source_name, table_name,
       (row_number() OVER (PARTITION BY source_name, table_name ORDER BY scanned_at DESC, scan_id DESC))::INT
           AS batch_rank,
       scan_id, scanned_at AS extracted_at, signature, size_bytes, row_count
FROM source_scans WHERE scan_id IN (SELECT scan_id FROM ingest_decisions WHERE is_batch)
QUALIFY batch_rank <= 50

WITH sources AS (
    SELECT source_name, count(last_extracted_at) AS table_count, max(last_extracted_at) AS last_extracted_at
    FROM extract_report GROUP BY source_name
)
SELECT *, CASE WHEN last_extracted_at > TIMESTAMPTZ '2025-12-25 00:00:00+00' THEN 'green'
               WHEN last_extracted_at > TIMESTAMPTZ '2025-12-02 00:00:00+00' THEN 'amber' ELSE 'red' END AS freshness,
       (sum(table_count) OVER ())::BIGINT AS all_tables
FROM sources

WITH cells AS (
    SELECT source_system,
           unnest(['birth_date', 'cin', 'phone', 'gender']) AS field_name,
           unnest([d.birth, d.cin, d.phone, d.gender]) AS delivered,
           unnest([s.birth_date::VARCHAR, s.cin, s.phone, s.gender]) AS standardized
    FROM delivered_patients d JOIN standardized_patients s USING (source_system, line_no)
), judged AS (
    SELECT *, CASE WHEN standardized != '' THEN 'usable'
                   WHEN regexp_matches(delivered, '[^\t-\r\x{85}\p{Z}]') THEN 'unreadable' ELSE 'blank' END AS state
    FROM cells
)
SELECT source_system, field_name, count(*) AS row_count,
       count(*) FILTER (state = 'blank') AS blank_rows,
       count(*) FILTER (state = 'unreadable') AS unreadable_rows,
       count(*) FILTER (state = 'usable') AS usable_rows,
       (2000 * usable_rows + row_count) // (2 * row_count) / 10 AS usable_rate
FROM judged GROUP BY source_system, field_name

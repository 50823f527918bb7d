WITH samples AS (
    SELECT 'patients' AS table_name, to_json(t) AS cells FROM clinic_patients t
    UNION ALL SELECT 'visits', to_json(t) FROM clinic_visits t
    UNION ALL SELECT 'diagnoses', to_json(t) FROM clinic_diagnoses t
    UNION ALL SELECT 'observations', to_json(t) FROM clinic_observations t
), described AS (
    SELECT 'patients' AS table_name, row_number() OVER () AS place, * FROM (DESCRIBE clinic_patients)
    UNION ALL SELECT 'visits', row_number() OVER (), * FROM (DESCRIBE clinic_visits)
    UNION ALL SELECT 'diagnoses', row_number() OVER (), * FROM (DESCRIBE clinic_diagnoses)
    UNION ALL SELECT 'observations', row_number() OVER (), * FROM (DESCRIBE clinic_observations)
)
SELECT table_name, column_name, place::INT AS position,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END AS data_type,
       count(cells) AS row_count, count(cells ->> column_name) AS filled_count,
       count(DISTINCT cells ->> column_name) AS distinct_count
FROM described LEFT JOIN samples USING (table_name) GROUP BY ALL

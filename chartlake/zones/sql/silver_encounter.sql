WITH delivered AS (
    SELECT source_system, 'care_records' AS source_table, patient_ref, record_id, [record_date, NULL, NULL] AS texts
    FROM care_records
    UNION ALL
    SELECT 'clinic', 'visits', patient_id::VARCHAR, id::VARCHAR,
           [admission_date, discharge_date, create_date, visit_type]
    FROM clinic_visits
), dated AS (
    SELECT *, [if(regexp_matches(t, '^\d{4}-\d\d-\d\d') AND t > '0001', try_cast(left(t, 10) AS DATE), NULL)
               FOR t IN texts] AS days
    FROM delivered WHERE patient_ref <> ''
)
SELECT DISTINCT sha256(source_system || '|' || source_system || '_' || patient_ref) AS patient_uuid,
       nullif(record_id, '') AS encounter_id, days[1] AS admission_date, days[2] AS discharge_date,
       days[3] AS create_date, nullif(texts[4], '') AS visit_type, source_table AS _source_table,
       source_system AS _source_system
FROM dated

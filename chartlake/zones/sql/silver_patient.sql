WITH conformed AS (
    SELECT DISTINCT sha256(source_system || '|' || source_system || '_' || local_id) AS patient_uuid,
           source_system || '_' || local_id AS source_patient_id, nullif(name, '') AS name,
           if(regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day > '0001', try_cast(day AS DATE), NULL) AS birth_date,
           CASE WHEN word IN ('m', 'h', 'homme') THEN 'male' WHEN word IN ('f', 'femme') THEN 'female'
                ELSE word END AS gender,
           nullif(address, '') AS address, nullif(cin, '') AS cin, nullif(city, '') AS birth_city,
           nullif(email, '') AS email, 'patients' AS _source_table, source_system AS _source_system
    FROM (SELECT *, left(if(source_system = 'clinic', birth, birth_text), 10) AS day,
                 lower(trim(nullif(gender, ''), ' ')) AS word
          FROM delivered_patients LEFT JOIN birth_dates_normalized USING (source_system, line_no))
    WHERE local_id <> ''
)
SELECT *, count(*) OVER (PARTITION BY name, birth_date, gender) > 1 AS is_duplicate FROM conformed

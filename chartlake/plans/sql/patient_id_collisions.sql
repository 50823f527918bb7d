-- DuckDB has no NFKD; removing accents and narrowing full-width letters stands in for it.
WITH alphabets AS (
    SELECT string_agg(chr(65248 + i::INT), '' ORDER BY i) AS wide, string_agg(chr(i::INT), '' ORDER BY i) AS narrow
    FROM range(33, 127) t(i)
), written AS (
    SELECT id, true AS is_main, name, birth_date AS birth FROM clinic_patients
    UNION ALL
    SELECT id, false, full_name, dob FROM clinic_civil_records
), people AS (
    SELECT id, is_main, name,
           lower(regexp_replace(strip_accents(translate(coalesce(name, ''), wide, narrow)), '[^A-Za-z0-9]', '', 'g'))
               AS name_key,
           trim(regexp_replace(birth, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS day,
           CASE WHEN regexp_full_match(day, '\d{4}.\d\d.\d\d') THEN try_strptime(day, ['%Y-%m-%d', '%Y/%m/%d'])
                WHEN regexp_full_match(day, '\d\d.\d\d.\d{4}') THEN try_strptime(day, ['%d/%m/%Y', '%d-%m-%Y'])
           END::DATE AS parsed,
           if(year(parsed) >= 1, parsed, NULL) AS born
    FROM written, alphabets
)
SELECT 'clinic_' || id AS patient_key, main.name AS main_name, other.name AS other_name,
       main.born AS main_birth_date, other.born AS other_birth_date,
       main.name_key <> other.name_key OR main.name_key = '' OR coalesce(main.born <> other.born, false) AS is_collision
FROM people main JOIN people other USING (id)
WHERE main.is_main AND NOT other.is_main

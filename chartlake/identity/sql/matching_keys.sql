-- DuckDB has no NFKD; removing accents and narrowing full-width letters stands in for it.
WITH alphabets AS (
    SELECT string_agg(chr(65248 + i::INT), '' ORDER BY i) AS wide, string_agg(chr(i::INT), '' ORDER BY i) AS narrow
    FROM range(33, 127) t(i)
), folded AS (
    SELECT *,
           lower(regexp_replace(strip_accents(translate(full_name, wide, narrow)), '[^A-Za-z0-9]', '', 'g'))
               AS name_key,
           lower(regexp_replace(strip_accents(translate(birth_city, wide, narrow)), '[^A-Za-z0-9]', '', 'g')) AS town
    FROM canonical_patients, alphabets
)
SELECT patient_key,
       row_number() OVER (ORDER BY list_position(['pharmacy', 'consultation', 'imaging', 'clinic'], source_system),
                                   source_patient_id) AS ingest_order,
       name_key, left(name_key, 4) AS name_prefix, birth_date, cin, if(birth_city = '', NULL, town) AS city_key,
       birth_date IS NOT NULL OR cin <> '' OR name_key <> '' AS has_identity
FROM folded

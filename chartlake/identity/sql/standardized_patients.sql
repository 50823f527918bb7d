-- Every delivered patient row with its canonical values.
WITH tidied AS (
    SELECT source_system, line_no,
           trim(regexp_replace(coalesce(COLUMNS(* EXCLUDE (source_system, line_no)), ''), '[\t-\r\x{85}\p{Z}]+', ' ',
               'g'))
               AS '\0'
    FROM delivered_patients
), parsed AS (
    SELECT *,
           CASE source_system WHEN 'imaging' THEN replace(name, '.', '')
                              WHEN 'consultation' THEN trim(given || ' ' || name) ELSE name END AS full_name,
           CASE WHEN regexp_full_match(birth, '\d{4}-\d\d-\d\d') THEN try_strptime(birth, '%Y-%m-%d')
                WHEN regexp_full_match(birth, '\d{4}/\d\d/\d\d') THEN try_strptime(birth, '%Y/%m/%d')
                WHEN regexp_full_match(birth, '\d\d/\d\d/\d{4}') THEN try_strptime(birth, '%d/%m/%Y')
                WHEN regexp_full_match(birth, '\d\d-\d\d-\d{4}') THEN try_strptime(birth, '%d-%m-%Y') END::DATE AS born,
           regexp_replace(cin, '[^0-9]', '', 'g') AS cin_digits,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits
    FROM tidied
)
SELECT source_system || '_' || local_id AS patient_key, source_system, local_id AS source_patient_id,
       if(source_system = 'consultation', given, split_part(full_name, ' ', 1)) AS first_name,
       if(source_system = 'consultation', name, regexp_extract(full_name, ' (.*)', 1)) AS last_name,
       full_name,
       if(year(born) >= 1, born, NULL) AS birth_date,
       if(length(cin_digits) BETWEEN 6 AND 12, cin_digits, '') AS cin,
       if(length(phone_digits) >= 11 AND phone_digits LIKE '261%', '0' || right(phone_digits, 9), phone_digits)
           AS phone,
       city AS birth_city, address,
       CASE WHEN upper(gender) IN ('M', 'H', 'HOMME', 'MALE', 'MASCULIN') THEN 'M'
            WHEN upper(gender) IN ('F', 'FEMME', 'FEMALE', 'FEMININ') THEN 'F' ELSE '' END AS gender,
       line_no
FROM parsed

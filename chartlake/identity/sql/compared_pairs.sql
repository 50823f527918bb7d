-- Every pair that shares a birth date, a national id, a phone, or a name and the lack of a birth date,
-- with its agreements and its scores in thousandths. No other pair can match or is plausible.
WITH records AS (
    SELECT k.*, c.phone, lower(c.full_name) AS name FROM matching_keys k JOIN canonical_patients c USING (patient_key)
), blocks AS (
    SELECT ingest_order,
           unnest([coalesce('b' || birth_date, 'n' || name_key), 'c' || nullif(cin, ''), 'p' || nullif(phone, '')])
               AS block
    FROM records
), pairs AS (
    SELECT DISTINCT a.ingest_order AS left_order, b.ingest_order AS right_order
    FROM blocks a JOIN blocks b ON a.block = b.block AND a.ingest_order < b.ingest_order
), flagged AS (
    SELECT a.patient_key AS left_key, b.patient_key AS right_key, left_order, right_order,
           a.name_key = b.name_key AND a.name_key <> '' AS same_name,
           coalesce(a.birth_date = b.birth_date, false) AS same_birth,
           a.cin = b.cin AND a.cin <> '' AS same_cin,
           coalesce(a.city_key = b.city_key, false) AS same_city,
           a.phone = b.phone AND a.phone <> '' AS same_phone,
           a.name_prefix = b.name_prefix AS same_prefix, a.name_prefix,
           a.birth_date IS NOT DISTINCT FROM b.birth_date AND a.name_key = b.name_key AS alike,
           alike AND a.cin = b.cin AND a.has_identity AS same_cin_key,
           alike AND a.phone = b.phone AND (same_name OR same_birth OR same_phone) AS same_phone_key,
           length(a.name) + length(b.name) AS letters,
           if(length(a.name) >= length(b.name), a.name, b.name) AS longer,
           if(length(a.name) >= length(b.name), b.name, a.name) AS shorter
    FROM pairs JOIN records a ON a.ingest_order = left_order JOIN records b ON b.ingest_order = right_order
), measured AS (
    -- The textbook table of common subsequence lengths, one row per letter of the longer name.
    SELECT *, list_reduce(
        [[unicode(longer[i])] FOR i IN range(1, length(longer) + 1)],
        lambda above, letter: list_reduce(
            [[j::INT] FOR j IN range(1, length(shorter) + 1)],
            lambda cells, j: list_append(cells, if(unicode(shorter[j[1]]) = letter[1], above[j[1]] + 1,
                                                   greatest(above[j[1] + 1], cells[-1]))),
            [0]),
        [0 FOR j IN range(length(shorter) + 1)])[-1] AS common
    FROM flagged
), rated AS (
    SELECT *, if(letters = 0, 500, (2000 * common + letters) // (2 * letters)) AS name_points FROM measured
)
SELECT * EXCLUDE (longer, shorter), if(letters = 0, 1, 2 * common / letters)::DOUBLE AS name_similarity,
       name_points + 300 * same_birth::INT + 100 * same_cin::INT + 100 * same_city::INT AS points,
       name_points + 300 * same_birth::INT + 200 * same_phone::INT AS phone_points
FROM rated

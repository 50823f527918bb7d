-- Every column of every table beside every field of the table's entity and of its guessed entity.
WITH fields AS (
    SELECT entity, unnest(names) AS field_name, generate_subscripts(names, 1) AS field_order FROM (VALUES
        ('Patient', ['source_patient_id', 'name', 'birth_date', 'gender', 'address', 'cin', 'birth_city', 'email']),
        ('Encounter', ['encounter_id', 'admission_date', 'discharge_date', 'create_date', 'visit_type']),
        ('Condition', ['diagnosis', 'diagnosis_code', 'category', 'code', 'info', 'name']),
        ('Observation', ['mortality', 'parity', 'gravida', 'live_births'])) t(entity, names)
), paired AS (
    SELECT c.*, f.*, is_main, f.entity = t.entity AS is_configured, f.entity = guessed_entity AS is_guessed,
           CASE WHEN suffix(field_name, '_date') THEN 'date' WHEN f.entity = 'Observation' THEN 'int'
                ELSE 'string' END AS kind,
           lower(column_name) AS lowered,
           array_to_string(list_sort(regexp_extract_all(lowered, '[^\t-\r\x{85}\p{Z}]+')), ' ') AS sorted
    FROM lake_type_map c JOIN table_entities t USING (source_name, table_name)
    JOIN fields f ON f.entity IN (t.entity, guessed_entity)
), measured AS (
    -- The textbook table of common subsequence lengths, one row per letter of the column's name.
    SELECT *, length(word) + length(field_name) AS letters, list_reduce(
        [[unicode(word[i])] FOR i IN range(1, length(word) + 1)],
        lambda above, letter: list_reduce(
            [[j::INT] FOR j IN range(1, length(field_name) + 1)],
            lambda cells, j: list_append(cells, if(unicode(field_name[j[1]]) = letter[1], above[j[1]] + 1,
                                                   greatest(above[j[1] + 1], cells[-1]))),
            [0]),
        [0 FOR j IN range(length(field_name) + 1)])[-1] AS common
    FROM (SELECT DISTINCT unnest([lowered, coalesce(sorted, '')]) AS word, field_name FROM paired)
)
SELECT p.*, synonym_rank, 2 * whole.common / whole.letters AS similarity,
       (200 * words.common // words.letters)::INT AS fuzzy_score,
       CASE WHEN synonym_rank IS NOT NULL THEN 'synonym' WHEN lowered = p.field_name THEN 'exact'
            WHEN fuzzy_score >= 60 THEN 'fuzzy' END AS match_kind,
       if(match_kind = 'fuzzy', fuzzy_score, NULL) AS score
FROM paired p LEFT JOIN column_synonyms USING (source_name, table_name, position, field_name)
JOIN measured whole ON whole.word = lowered AND whole.field_name = p.field_name
JOIN measured words ON words.word = coalesce(sorted, '') AND words.field_name = p.field_name

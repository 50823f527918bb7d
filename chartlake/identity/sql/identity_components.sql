WITH RECURSIVE edges AS (
    SELECT left_key AS a, right_key AS b FROM match_pairs UNION ALL SELECT right_key, left_key FROM match_pairs
), reached AS (
    SELECT patient_key, patient_key AS other FROM matching_keys
    UNION
    SELECT patient_key, b FROM reached JOIN edges ON a = other
)
SELECT r.patient_key, arg_min(other, ingest_order) AS component_key, count(*) AS component_size,
       count(DISTINCT source_system)::INT AS source_count
FROM reached r JOIN matching_keys k ON k.patient_key = other JOIN canonical_patients c ON c.patient_key = other
GROUP BY r.patient_key

-- The records taken one by one, per birth date (or per name, where there is none), under each variant.
WITH RECURSIVE rivals AS (
    SELECT variant, right_key AS patient_key, list(left_key) AS earlier FROM variant_matches GROUP BY ALL
), queue AS (
    SELECT variant, patient_key, ingest_order, coalesce(earlier, []) AS earlier,
           coalesce(birth_date::VARCHAR, name_key) AS lane,
           row_number() OVER (PARTITION BY variant, lane ORDER BY ingest_order) AS turn
    FROM (SELECT *, unnest(['sequential', 'clustered', 'phone']) AS variant FROM matching_keys)
    JOIN exact_clusters USING (patient_key)
    LEFT JOIN rivals USING (variant, patient_key)
    WHERE is_anchor OR variant <> 'clustered'
), walk AS (
    SELECT variant, lane, turn, patient_key, ingest_order, [patient_key] AS masters FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.variant, q.lane, q.turn, q.patient_key, q.ingest_order,
           if(list_has_any(w.masters, q.earlier), w.masters, list_append(w.masters, q.patient_key))
    FROM walk w JOIN queue q ON q.variant = w.variant AND q.lane = w.lane AND q.turn = w.turn + 1
), founders AS (
    SELECT variant, patient_key AS founder_key,
           printf('PAT-%04d', row_number() OVER (PARTITION BY variant ORDER BY ingest_order)) AS master_patient_id
    FROM walk WHERE masters[-1] = patient_key
), decided AS (
    SELECT variant, founder_key AS patient_key, founder_key, master_patient_id, 'new_master' AS match_method,
           1::DOUBLE AS match_score
    FROM founders
    UNION ALL
    SELECT m.variant, right_key, founder_key, master_patient_id, match_method, match_score
    FROM variant_matches m JOIN founders f ON f.variant = m.variant AND f.founder_key = m.left_key
    QUALIFY row_number() OVER (PARTITION BY m.variant, right_key
                               ORDER BY is_exact DESC, match_score DESC, is_exact OR same_prefix DESC, left_order) = 1
), everybody AS (
    SELECT * FROM decided
    UNION ALL
    SELECT variant, c.patient_key, founder_key, master_patient_id, 'exact', 1
    FROM exact_clusters c JOIN decided d ON d.patient_key = c.anchor_key AND variant = 'clustered' AND NOT is_anchor
)
SELECT variant, founder_key, patient_key, source_system, source_patient_id, master_patient_id, match_method,
       match_score,
       CASE WHEN variant = 'clustered' AND NOT is_anchor THEN 'same matching key as the anchor ' || anchor_key
            WHEN match_method = 'new_master' THEN 'no earlier master matches exactly or scores 0.8 or more'
            WHEN match_method = 'exact' THEN 'same matching key, or same birth date and '
                 || if(variant = 'phone', 'phone', 'cin') || ', as ' || founder_key
            ELSE 'best score, ' || match_score || ', with ' || founder_key END AS explanation
FROM everybody JOIN canonical_patients USING (patient_key) JOIN exact_clusters USING (patient_key)

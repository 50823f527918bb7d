SELECT count(*) AS total_patients, count(DISTINCT master_patient_id) AS total_masters,
       count(*) FILTER (is_duplicate) AS duplicates,
       ((20000 * duplicates + total_patients) // greatest(2 * total_patients, 1)) / 100 AS duplicate_rate,
       count(*) FILTER (match_method = 'new_master') AS new_master_rows,
       count(*) FILTER (match_method = 'exact') AS exact_rows,
       count(*) FILTER (match_method = 'probabilistic') AS probabilistic_rows,
       ((2000 * new_master_rows + count(match_method)) // greatest(2 * count(match_method), 1)) / 10
           AS new_master_share,
       ((2000 * exact_rows + count(match_method)) // greatest(2 * count(match_method), 1)) / 10 AS exact_share,
       ((2000 * probabilistic_rows + count(match_method)) // greatest(2 * count(match_method), 1)) / 10
           AS probabilistic_share
FROM silver_patient_enriched

WITH labelled AS (SELECT * FROM matching_keys LEFT JOIN identity_labels USING (patient_key)),
members AS (
    SELECT ingest_order, ground_truth_id, unnest(['name_prefix', 'birth_date', 'cin']) AS block_rule,
           unnest([name_prefix, birth_date::VARCHAR, nullif(cin, '')]) AS block
    FROM labelled
), pairs AS (
    SELECT DISTINCT unnest([block_rule, 'any']) AS block_rule, a.ingest_order AS earlier, b.ingest_order AS later,
           a.ground_truth_id = b.ground_truth_id AS actual
    FROM members a JOIN members b USING (block_rule, block) WHERE a.ingest_order < b.ingest_order
), sizes AS (SELECT block_rule, count(*) AS size FROM members WHERE block IS NOT NULL GROUP BY block_rule, block)
SELECT block_rule,
       if(block_rule = 'any', NULL, (SELECT count(*) FROM sizes WHERE block_rule = r.block_rule)) AS blocks,
       if(block_rule = 'any', NULL, (SELECT coalesce(max(size), 0) FROM sizes WHERE block_rule = r.block_rule))
           AS largest_block,
       candidate_pairs, true_pairs,
       if(true_pairs = 0, 0, true_pairs / (SELECT count(*) FROM labelled a JOIN labelled b USING (ground_truth_id)
                                           WHERE a.ingest_order < b.ingest_order)) AS pair_recall
FROM (
    SELECT block_rule, count(earlier) AS candidate_pairs, count(*) FILTER (actual) AS true_pairs
    FROM (SELECT unnest(['name_prefix', 'birth_date', 'cin', 'any']) AS block_rule) LEFT JOIN pairs USING (block_rule)
    GROUP BY block_rule
) r

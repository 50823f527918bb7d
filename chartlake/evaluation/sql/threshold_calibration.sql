WITH labelled AS (SELECT patient_key, ground_truth_id FROM canonical_patients JOIN identity_labels USING (patient_key)),
judged AS (
    SELECT v.*, a.ground_truth_id = b.ground_truth_id AS actual
    FROM comparison_vectors v JOIN labelled a ON a.patient_key = left_key JOIN labelled b ON b.patient_key = right_key
), counts AS (
    SELECT threshold_pct::INT AS threshold_pct, count(*) FILTER (actual) AS tp, count(*) FILTER (NOT actual) AS fp,
           (SELECT count(*) FROM labelled a JOIN labelled b USING (ground_truth_id) WHERE a.patient_key < b.patient_key)
               - count(*) FILTER (actual) AS fn
    FROM range(50, 101, 5) t(threshold_pct)
    LEFT JOIN judged ON (same_birth AND same_cin) OR score::DECIMAL(4, 3) * 100 >= threshold_pct
    GROUP BY threshold_pct
)
SELECT *, if(tp = 0, 0, tp / (tp + fp)) AS pair_precision, if(tp = 0, 0, tp / (tp + fn)) AS pair_recall,
       if(tp = 0, 0, 2 * pair_precision * pair_recall / (pair_precision + pair_recall)) AS f1
FROM counts

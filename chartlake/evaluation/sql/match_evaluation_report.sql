WITH variants AS (SELECT unnest(['sequential', 'clustered', 'phone']) AS variant),
sizes AS (
    SELECT variant, count(patient_key) AS records, count(DISTINCT master_patient_id) AS masters,
           count(DISTINCT ground_truth_id) AS persons
    FROM variants LEFT JOIN (SELECT * FROM variant_decisions JOIN identity_labels USING (patient_key)) USING (variant)
    GROUP BY variant
), counts AS (
    SELECT variant, count(*) FILTER (predicted AND actual) AS tp, count(*) FILTER (NOT actual) AS fp,
           count(*) FILTER (NOT predicted) AS fn
    FROM variants LEFT JOIN labelled_pairs USING (variant) GROUP BY variant
)
SELECT *, if(tp = 0, 0, tp / (tp + fp)) AS pair_precision, if(tp = 0, 0, tp / (tp + fn)) AS pair_recall,
       if(tp = 0, 0, 2 * pair_precision * pair_recall / (pair_precision + pair_recall)) AS f1
FROM sizes JOIN counts USING (variant)

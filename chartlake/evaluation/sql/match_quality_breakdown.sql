WITH occurring AS (
    SELECT DISTINCT unnest(['method', 'source']) AS dimension, unnest([match_method, source_system]) AS segment
    FROM resolve_identities JOIN identity_labels USING (patient_key)
), touched AS (
    SELECT unnest(list_distinct(segments)) AS segment, predicted, actual
    FROM labelled_pairs WHERE variant = 'sequential'
)
SELECT dimension, segment, count(*) FILTER (predicted AND actual) AS tp, count(*) FILTER (NOT actual) AS fp,
       count(*) FILTER (NOT predicted) AS fn,
       if(tp = 0, 0, tp / (tp + fp)) AS pair_precision, if(tp = 0, 0, tp / (tp + fn)) AS pair_recall,
       if(tp = 0, 0, 2 * pair_precision * pair_recall / (pair_precision + pair_recall)) AS f1
FROM occurring LEFT JOIN touched USING (segment) GROUP BY dimension, segment

-- The matching pairs under each matcher variant; the clustered one sees anchors only.
WITH by_cin AS (SELECT *, same_cin_key OR (same_birth AND same_cin) AS is_exact FROM compared_pairs),
anchors AS (SELECT anchor_key FROM exact_clusters),
candidates AS (
    SELECT 'sequential' AS variant, left_key, right_key, left_order, same_prefix, is_exact, points FROM by_cin
    UNION ALL
    SELECT 'clustered', left_key, right_key, left_order, same_prefix, is_exact, points FROM by_cin
    WHERE left_key IN (SELECT * FROM anchors) AND right_key IN (SELECT * FROM anchors)
    UNION ALL
    SELECT 'phone', left_key, right_key, left_order, same_prefix, same_phone_key OR (same_birth AND same_phone),
           phone_points
    FROM compared_pairs
)
SELECT *, if(is_exact, 'exact', 'probabilistic') AS match_method, if(is_exact, 1, points / 1000) AS match_score
FROM candidates WHERE is_exact OR points >= 800

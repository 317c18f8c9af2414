WITH measured AS (
    SELECT
        a.feature AS feature_a,
        b.feature AS feature_b,
        corr(a.feature_value, b.feature_value) AS r
    FROM training_matrix a
    JOIN training_matrix b USING (account_id)
    GROUP BY ALL
    HAVING count(DISTINCT a.feature_value) > 1 AND count(DISTINCT b.feature_value) > 1
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b
    FROM top_features a
    JOIN top_features b ON a.feature_rank < b.feature_rank
)
SELECT feature_a, feature_b, coalesce(r, 0) AS r, abs(coalesce(r, 0)) >= 0.999999 AS redundant
FROM pairs
LEFT JOIN measured USING (feature_a, feature_b)

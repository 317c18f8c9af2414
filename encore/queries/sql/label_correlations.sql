SELECT
    feature,
    count(value) AS pair_count,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT label) > 1
        THEN corr(value, label) ELSE 0
    END AS r
FROM candidate_names
LEFT JOIN (SELECT * FROM training_values WHERE value IS NOT NULL) USING (feature)
GROUP BY feature

-- The Mann-Whitney statistic: the positives' rank sum, with tied values sharing their mean rank.
WITH ranked AS (
    SELECT
        feature,
        label,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM training_values
    WHERE value IS NOT NULL
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(value, 9))
)
SELECT
    feature,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc
FROM candidate_names
LEFT JOIN ranked USING (feature)
GROUP BY feature

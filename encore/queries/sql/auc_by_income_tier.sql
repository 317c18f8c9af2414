WITH ranked AS (
    SELECT
        coalesce(income_tier, 'none') AS income_tier,
        label,
        score,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM ridge_training_scores
    LEFT JOIN account_tiers USING (account_id)
    WINDOW by_score AS (PARTITION BY income_tier ORDER BY round(score, 9))
)
SELECT
    income_tier,
    count(*) AS account_count,
    sum(label)::BIGINT AS positives,
    avg(score) AS mean_score,
    (sum(mean_rank * label) - positives * (positives + 1) / 2)
        / nullif(positives * (account_count - positives), 0) AS auc
FROM ranked
GROUP BY income_tier

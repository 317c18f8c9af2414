WITH ranked AS (
    SELECT
        *,
        row_number() OVER (ORDER BY round(score, 9) DESC, account_id) AS r,
        count(*) OVER () AS n,
        nullif(sum(label) OVER (), 0) AS all_positives
    FROM ridge_training_scores
), deciles AS (
    SELECT
        greatest(1, ceil(10 * (r - 1) / greatest(n - 1, 1)))::INT AS decile,
        count(*) AS account_count,
        sum(label)::BIGINT AS positives,
        avg(score) AS mean_score,
        avg(label) / any_value(all_positives / n) AS lift,
        sum(label) / any_value(all_positives) AS share
    FROM ranked
    GROUP BY decile
)
SELECT * EXCLUDE (share), sum(share) OVER (ORDER BY decile) AS captured FROM deciles

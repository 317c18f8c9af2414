-- Each model's normal equations, solved by Gauss-Jordan elimination. Place 0 is the intercept,
-- places 1 to 10 are the features, and place 11 is the label.
WITH RECURSIVE design AS (
    SELECT
        model,
        account_id,
        feature_rank AS place,
        coalesce((feature_value - center) / spread, 0) AS x
    FROM model_training_rows
    JOIN model_scalers USING (model, feature)
    JOIN top_features USING (feature)
    UNION ALL
    SELECT DISTINCT model, account_id, unnest([0, 11]), unnest([1, label]) FROM model_training_rows
), elimination(step, model, i, j, v) AS (
    SELECT 0, model, a.place, b.place, fsum(a.x * b.x) + if(a.place = b.place AND a.place > 0, 1, 0)
    FROM design a
    JOIN design b USING (model, account_id)
    WHERE a.place <= 10
    GROUP BY model, a.place, b.place
    UNION ALL
    SELECT step + 1, model, i, j, if(i = step, v / corner, v - beside * above / corner)
    FROM (
        SELECT
            *,
            max(v) FILTER (i = step AND j = step) OVER (PARTITION BY model) AS corner,
            max(v) FILTER (j = step) OVER (PARTITION BY model, i) AS beside,
            max(v) FILTER (i = step) OVER (PARTITION BY model, j) AS above
        FROM elimination
        WHERE step <= 10
    )
)
SELECT model, coalesce(feature, 'intercept') AS term, v AS weight
FROM elimination
LEFT JOIN top_features ON feature_rank = i
WHERE step = 11 AND j = 11

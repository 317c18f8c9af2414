-- Every training and requested account under every model, with its own and with the full scaler.
WITH inputs AS (
    SELECT 'training' AS population, account_id, feature, feature_value FROM training_matrix
    UNION ALL
    SELECT 'requested', account_id, feature, feature_value FROM scoring_matrix
)
SELECT
    population,
    account_id,
    w.model,
    s.model AS scaler,
    any_value(b.weight)
        + coalesce(sum(w.weight * (feature_value - center) / spread ORDER BY i.feature), 0) AS score
FROM inputs i
JOIN ridge_weights w ON w.term = i.feature
JOIN ridge_weights b ON b.term = 'intercept' AND b.model = w.model
JOIN model_scalers s ON s.feature = i.feature AND s.model IN (0, w.model)
GROUP BY population, account_id, w.model, s.model

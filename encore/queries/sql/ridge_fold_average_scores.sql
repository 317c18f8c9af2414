SELECT
    account_id,
    avg(score) FILTER (scaler = 0) AS full_scaler_score,
    avg(score) FILTER (scaler = model) AS fold_scaler_score
FROM ridge_scores
WHERE population = 'requested' AND model > 0
GROUP BY account_id

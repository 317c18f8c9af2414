SELECT account_id, label, fold, score AS ridge_score
FROM stratified_folds
JOIN ridge_scores USING (account_id)
WHERE population = 'training' AND model = fold AND scaler = fold

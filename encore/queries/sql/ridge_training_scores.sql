SELECT account_id, label, score
FROM ridge_scores
JOIN labelled_accounts USING (account_id)
WHERE population = 'training' AND model = 0

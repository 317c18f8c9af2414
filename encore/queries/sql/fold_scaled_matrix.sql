SELECT account_id, m.feature, fold, center, spread, (feature_value - center) / spread AS scaled
FROM training_matrix m
JOIN stratified_folds USING (account_id)
LEFT JOIN model_scalers s ON s.feature = m.feature AND model = fold

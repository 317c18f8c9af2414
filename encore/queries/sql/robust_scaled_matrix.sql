SELECT account_id, feature, center, spread, (feature_value - center) / spread AS scaled
FROM training_matrix
JOIN model_scalers USING (feature)
WHERE model = 0

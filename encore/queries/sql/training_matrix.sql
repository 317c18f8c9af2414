SELECT account_id, feature, coalesce(value, median_value) AS feature_value, label
FROM training_values
JOIN imputation_statistics USING (feature)

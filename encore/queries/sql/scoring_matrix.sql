SELECT account_id, feature, coalesce(value, median_value, 0) AS feature_value, true AS is_known
FROM candidate_values
JOIN imputation_statistics USING (feature)
SEMI JOIN clean_requests USING (account_id)
UNION ALL
SELECT account_id, unnest((SELECT list(feature) FROM top_features)), 0, false
FROM unknown_requests

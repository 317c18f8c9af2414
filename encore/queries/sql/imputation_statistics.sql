SELECT
    feature,
    count(value) AS value_count,
    count(account_id) - count(value) AS null_count,
    median(value) AS median_value,
    mode(value ORDER BY value) AS mode_value
FROM top_features
LEFT JOIN training_values USING (feature)
GROUP BY feature

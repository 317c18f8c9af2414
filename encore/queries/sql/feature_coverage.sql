SELECT
    feature,
    population,
    count(account_id) AS account_count,
    count(account_id) - count(value) AS null_count,
    avg(value) AS mean_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM (SELECT feature, unnest(['training', 'requested']) AS population FROM candidate_names)
LEFT JOIN (
    SELECT 'training' AS population, * FROM training_values
    UNION ALL
    SELECT 'requested', * FROM candidate_values SEMI JOIN clean_requests USING (account_id)
) USING (feature, population)
GROUP BY feature, population

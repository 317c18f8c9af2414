SELECT
    row_id,
    account_id AS id,
    in_accounts IS NOT NULL AS is_known,
    coalesce(score, 0) AS predicted
FROM clean_requests
LEFT JOIN account_universe USING (account_id)
LEFT JOIN (
    SELECT * FROM ridge_scores WHERE population = 'requested' AND model = 0
) USING (account_id)

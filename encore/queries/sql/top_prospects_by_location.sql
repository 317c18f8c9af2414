SELECT
    account_id,
    location_mode,
    row_number() OVER (PARTITION BY location_mode ORDER BY round(score, 9) DESC, account_id)::INT
        AS prospect_rank,
    score AS predicted
FROM ridge_scores
JOIN affinity_codes USING (account_id)
WHERE population = 'requested' AND model = 0
QUALIFY prospect_rank <= 100

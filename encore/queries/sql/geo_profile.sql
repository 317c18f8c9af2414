SELECT
    account_id,
    coalesce(COLUMNS(a.* EXCLUDE (account_id, row_id)), 0),
    if(income_tier = 'low', 1, 0) AS inc_tier_low,
    if(income_tier = 'mid', 1, 0) AS inc_tier_mid,
    if(income_tier = 'high', 1, 0) AS inc_tier_high,
    if(income_tier = 'very_high', 1, 0) AS inc_tier_very_high,
    if(income_tier = 'unknown', 1, 0) AS inc_tier_unknown,
    if(pop_tier = 'rural', 1, 0) AS pop_tier_rural,
    if(pop_tier = 'suburban', 1, 0) AS pop_tier_suburban,
    if(pop_tier = 'urban', 1, 0) AS pop_tier_urban,
    if(pop_tier = 'dense_urban', 1, 0) AS pop_tier_dense_urban,
    if(pop_tier = 'unknown', 1, 0) AS pop_tier_unknown
FROM located_accounts a
JOIN account_tiers USING (account_id)

SELECT
    account_id,
    musician_mode,
    location_mode,
    if(musician_mode IS NULL, 0, dense_rank() OVER (ORDER BY musician_mode NULLS LAST))::INT
        AS musician_mode_enc,
    if(location_mode IS NULL, 0, dense_rank() OVER (ORDER BY location_mode NULLS LAST))::INT
        AS location_mode_enc
FROM account_universe
LEFT JOIN favorite_location USING (account_id)

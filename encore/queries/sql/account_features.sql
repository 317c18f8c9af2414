SELECT *
FROM (SELECT account_id FROM account_universe)
LEFT JOIN subscription_profile USING (account_id)
LEFT JOIN ticket_profile USING (account_id)
LEFT JOIN donor_profile USING (account_id)
LEFT JOIN geo_profile USING (account_id)
LEFT JOIN favorite_location USING (account_id)
LEFT JOIN collapsed_addresses USING (account_id)
LEFT JOIN (
    SELECT account_id, musician_mode_enc, location_mode_enc FROM affinity_codes
) USING (account_id)

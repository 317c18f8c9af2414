SELECT row_id, musician, account_id, s.location_key, count(*) AS exposures
FROM clean_subscriptions s
LEFT JOIN concert_triples c ON c.season_key = s.season AND c.location_key = s.location_key
WHERE account_id IS NOT NULL
GROUP BY ALL

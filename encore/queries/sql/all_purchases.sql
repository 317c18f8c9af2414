SELECT 'subscriptions' AS source, row_id, account_id, season_year, price_level, no_seats
FROM clean_subscriptions
UNION ALL
SELECT 'tickets', row_id, account_id, season_year, price_level, no_seats
FROM clean_tickets

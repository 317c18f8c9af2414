SELECT
    row_id,
    account_id,
    season_year,
    no_seats,
    EXISTS (SELECT 1 FROM clean_labels l WHERE l.account_id = t.account_id) AS in_train,
    EXISTS (SELECT 1 FROM clean_requests r WHERE r.account_id = t.account_id) AS in_requests
FROM clean_tickets t
WHERE account_id IN (SELECT account_id FROM clean_labels)
    OR account_id IN (SELECT account_id FROM clean_requests)

SELECT account_id, count(*) AS request_count, min(row_id) AS first_row_id
FROM clean_requests
ANTI JOIN account_universe USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY account_id

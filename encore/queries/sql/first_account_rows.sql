SELECT
    account_id,
    row_id,
    count(*) OVER (PARTITION BY account_id) AS record_count,
    * EXCLUDE (account_id, row_id)
FROM clean_accounts
WHERE account_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY account_id)

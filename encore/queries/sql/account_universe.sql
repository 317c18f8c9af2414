SELECT
    account_id,
    bool_or(source = 'accounts') AS in_accounts,
    bool_or(source = 'subscriptions') AS in_subscriptions,
    bool_or(source = 'tickets') AS in_tickets
FROM (
    SELECT 'accounts' AS source, account_id FROM clean_accounts
    UNION ALL
    SELECT source, account_id FROM all_purchases
)
WHERE account_id IS NOT NULL
GROUP BY account_id

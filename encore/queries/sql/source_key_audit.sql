WITH ids AS (
    SELECT 'accounts' AS source, account_id FROM clean_accounts
    UNION ALL SELECT source, account_id FROM all_purchases
    UNION ALL SELECT 'train_labels', account_id FROM clean_labels
    UNION ALL SELECT 'score_requests', account_id FROM clean_requests
), per_id AS (
    SELECT
        source,
        account_id,
        count(*) AS n,
        bool_or(source = 'accounts') OVER (PARTITION BY account_id) AS has_account
    FROM ids
    GROUP BY source, account_id
), sources AS (
    SELECT unnest(['accounts', 'subscriptions', 'tickets', 'train_labels', 'score_requests'])
        AS source
)
SELECT
    source,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(max(n) FILTER (account_id IS NULL), 0) AS missing_id_rows,
    count(account_id) AS distinct_ids,
    count(account_id) FILTER (n > 1) AS repeated_ids,
    count(account_id) FILTER (NOT has_account) AS ids_without_account,
    coalesce(max(n) FILTER (account_id IS NOT NULL), 0) AS largest_id_rows
FROM sources
LEFT JOIN per_id USING (source)
GROUP BY source

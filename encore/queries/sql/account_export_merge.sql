WITH records AS (
    SELECT false AS exported, * FROM clean_accounts
    UNION ALL
    SELECT
        true, row_id, account_id,
        $zip(shipping_zip_code), shipping_city, $zip(billing_zip_code), billing_city,
        amount_donated_2013, amount_donated_lifetime, no_donations_lifetime
    FROM account_export_ingest
    WHERE status = 'ok'
), opening AS (
    SELECT account_id, any_value(COLUMNS('zip|city|donat') ORDER BY row_id)
    FROM records
    WHERE NOT exported
    GROUP BY account_id
), merged AS (
    SELECT account_id, any_value(COLUMNS('zip|city|donat') ORDER BY exported, row_id)
    FROM records
    WHERE account_id IS NOT NULL
    GROUP BY account_id
)
SELECT *, CASE
    WHEN account_id IN (SELECT account_id FROM (FROM merged INTERSECT FROM opening)) THEN 'kept'
    WHEN account_id IN (SELECT account_id FROM opening) THEN 'updated'
    ELSE 'inserted'
END AS outcome
FROM merged

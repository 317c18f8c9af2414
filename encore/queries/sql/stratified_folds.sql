SELECT
    account_id,
    label,
    ((row_number() OVER (ORDER BY label, md5('42:' || account_id), account_id) - 1) % 5 + 1)::INT
        AS fold
FROM labelled_accounts

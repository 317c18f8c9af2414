SELECT
    account_id,
    first(label ORDER BY row_id) AS label,
    count(*) AS label_rows,
    count(DISTINCT label) = 2 AS conflicting
FROM clean_labels
SEMI JOIN account_universe USING (account_id)
WHERE label IN (0, 1)
GROUP BY account_id

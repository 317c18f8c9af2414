WITH counts AS (
    SELECT
        indicator,
        count(label) AS account_count,
        count(*) FILTER (label = 1) AS positives,
        (SELECT count(*) FROM labelled_accounts) AS n,
        (SELECT avg(label) FROM labelled_accounts) AS rate
    FROM address_indicators
    LEFT JOIN labelled_accounts USING (account_id)
    GROUP BY indicator
)
SELECT
    indicator,
    account_count,
    positives,
    CASE WHEN account_count IN (0, n) OR rate IN (0, 1) THEN 0
        ELSE (positives - account_count * rate)
            / sqrt(account_count * (n - account_count) * rate * (1 - rate))
    END AS r
FROM counts

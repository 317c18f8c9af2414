-- Favorites over 'all' seasons and over 'past' seasons only.
WITH scoped AS (
    SELECT 'all' AS scope, * FROM performer_exposure
    UNION ALL
    SELECT 'past', * FROM performer_exposure
    WHERE row_id IN (SELECT row_id FROM clean_subscriptions WHERE season_year < 2014)
), performer AS (
    SELECT scope, account_id, musician AS musician_mode, sum(exposures)::BIGINT AS total
    FROM scoped
    WHERE musician IS NOT NULL
    GROUP BY scope, account_id, musician
    QUALIFY row_number() OVER (PARTITION BY scope, account_id ORDER BY total DESC, musician) = 1
), hall AS (
    SELECT scope, account_id, location_key AS location_mode
    FROM scoped
    LEFT JOIN performer USING (scope, account_id)
    WHERE location_key IS NOT NULL AND (musician_mode IS NULL OR musician = musician_mode)
    GROUP BY scope, account_id, location_key
    QUALIFY row_number() OVER (
        PARTITION BY scope, account_id ORDER BY sum(exposures) DESC, location_key
    ) = 1
)
SELECT scope, account_id, musician_mode, coalesce(total, 0) AS exposures, location_mode
FROM (SELECT DISTINCT scope, account_id FROM scoped)
LEFT JOIN performer USING (scope, account_id)
LEFT JOIN hall USING (scope, account_id)

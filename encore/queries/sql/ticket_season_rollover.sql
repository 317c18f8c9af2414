SELECT *
FROM ticket_profile
JOIN (
    SELECT account_id, CASE
        WHEN bool_and(season_year = 2013) THEN 'inserted'
        WHEN bool_or(season_year = 2013) THEN 'updated'
        ELSE 'kept'
    END AS outcome
    FROM clean_tickets
    WHERE season_year < 2014
    GROUP BY account_id
) USING (account_id)

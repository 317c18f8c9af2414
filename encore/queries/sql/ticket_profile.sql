SELECT
    account_id,
    count(*) AS tkt_season_year_count,
    count(DISTINCT season_year) AS tkt_season_year_nunique,
    max(season_year) AS tkt_season_year_max,
    mode(price_level ORDER BY price_level) AS tkt_price_level_mode,
    coalesce(sum(no_seats), 0) AS tkt_no_seats_sum,
    mode(no_seats ORDER BY no_seats) AS tkt_no_seats_mode,
    mode(concert_set ORDER BY concert_set) AS tkt_set_mode,
    mode(multiple_tickets_num ORDER BY multiple_tickets_num) AS tkt_multiple_tickets_num_mode,
    mode(marketing_source ORDER BY marketing_source) AS tkt_marketing_source_mode
FROM clean_tickets
WHERE account_id IS NOT NULL AND season_year < 2014
GROUP BY account_id

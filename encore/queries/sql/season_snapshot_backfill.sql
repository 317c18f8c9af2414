SELECT
    cutoff::INT AS cutoff,
    account_id,
    count(*) AS sub_counts,
    count(DISTINCT season_year) AS sub_season_year_nunique,
    max(season_year) AS sub_last_season,
    ((cutoff - max(season_year)) * 12)::INT AS sub_months_since_last,
    coalesce(sum(no_seats), 0) AS sub_total_seats,
    avg(price_level) AS sub_avg_price
FROM (SELECT *, unnest(range(2009, 2015)) AS cutoff FROM clean_subscriptions)
WHERE account_id IS NOT NULL AND season_year < cutoff
GROUP BY cutoff, account_id

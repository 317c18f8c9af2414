SELECT
    account_id,
    max(season_year) AS sub_season_year_max,
    min(season_year) AS sub_season_year_min,
    count(season_year) AS sub_season_year_count,
    count(DISTINCT season_year) AS sub_season_year_nunique,
    mode(season_year ORDER BY season_year) AS sub_season_year_mode,
    avg(price_level) AS sub_price_level_mean,
    max(price_level) AS sub_price_level_max,
    min(price_level) AS sub_price_level_min,
    avg(no_seats) AS sub_no_seats_mean,
    coalesce(sum(no_seats), 0) AS sub_no_seats_sum,
    count(DISTINCT location) AS sub_location_nunique,
    mode(section ORDER BY section) AS sub_section_mode,
    mode(package ORDER BY package) AS sub_package_mode,
    mode(multiple_subs_num ORDER BY multiple_subs_num) AS sub_multiple_subs_num_mode
FROM clean_subscriptions
WHERE account_id IS NOT NULL AND season_year < 2014
GROUP BY account_id

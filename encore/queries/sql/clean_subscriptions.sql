SELECT
    row_id,
    $text(account_id) AS account_id,
    $text(season) AS season,
    $season(season) AS season_year,
    $text(location) AS location,
    lower($text(location)) AS location_key,
    $text(section) AS section,
    $text(package) AS package,
    $number(price_level) AS price_level,
    $number(no_seats) AS no_seats,
    $number(subscription_tier) AS subscription_tier,
    $yes_no(multiple_subs) AS multiple_subs_num
FROM subscriptions

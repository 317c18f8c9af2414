SELECT
    row_id,
    $text(account_id) AS account_id,
    $season(season) AS season_year,
    $text(location) AS location,
    $number(concert_set) AS concert_set,
    $number(price_level) AS price_level,
    $number(no_seats) AS no_seats,
    $yes_no(multiple_tickets) AS multiple_tickets_num,
    $text(marketing_source) AS marketing_source
FROM tickets

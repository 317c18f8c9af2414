SELECT
    row_id,
    $text(season) AS season_key,
    lower($text(location)) AS location_key,
    nullif($trim(first_entry), '') AS musician,
    $text(concert_name) AS concert
FROM (SELECT *, string_split($text(who), ',')[1] AS first_entry FROM concerts)

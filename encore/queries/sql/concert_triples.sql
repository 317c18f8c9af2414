SELECT DISTINCT season_key, $text(location) AS location, location_key, musician
FROM clean_concerts
JOIN concerts USING (row_id)

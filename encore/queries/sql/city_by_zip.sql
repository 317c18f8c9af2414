SELECT zip_key, max(row_id) AS row_id, last(city ORDER BY row_id) AS city, count(*) AS listing_count
FROM clean_zipcodes
WHERE zip_key IS NOT NULL
GROUP BY zip_key

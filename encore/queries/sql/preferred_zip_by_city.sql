WITH pool AS (
    SELECT *
    FROM clean_zipcodes
    WHERE city_key IS NOT NULL AND zip_key IS NOT NULL
    QUALIFY is_standard = bool_or(is_standard) OVER (PARTITION BY city_key)
)
SELECT city_key, zip_key AS preferred_zip, is_standard AS from_standard, count(*) AS zip_rows
FROM pool
GROUP BY city_key, zip_key, is_standard
QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY count(*) DESC, min(row_id)) = 1

SELECT
    account_id,
    indicator,
    (dense_rank() OVER (ORDER BY kind, indicator) - 1)::INT AS indicator_no
FROM (
    SELECT account_id, 1 AS kind, 'zip_' || zip_level AS indicator FROM collapsed_addresses
    UNION ALL
    SELECT account_id, 2, 'city_' || city_level FROM collapsed_addresses
)

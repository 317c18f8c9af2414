SELECT field, level, count(*) AS account_count
FROM (
    SELECT 'zip' AS field, shipping_zip_imputed AS level FROM canonical_address
    UNION ALL
    SELECT 'city', shipping_city FROM canonical_address
)
WHERE level IS NOT NULL
GROUP BY field, level
HAVING count(*) >= 10

WITH imputed AS (
    SELECT
        a.*,
        coalesce(shipping_zip, s.preferred_zip, billing_zip, b.preferred_zip)
            AS shipping_zip_imputed,
        CASE
            WHEN shipping_zip IS NOT NULL THEN 'shipping_zip'
            WHEN s.preferred_zip IS NOT NULL THEN 'shipping_city'
            WHEN billing_zip IS NOT NULL THEN 'billing_zip'
            WHEN b.preferred_zip IS NOT NULL THEN 'billing_city'
            ELSE 'none'
        END AS zip_source
    FROM clean_accounts a
    LEFT JOIN preferred_zip_by_city s ON s.city_key = lower(shipping_city)
    LEFT JOIN preferred_zip_by_city b ON b.city_key = lower(billing_city)
)
SELECT
    a.row_id,
    account_id,
    shipping_zip_imputed,
    zip_source,
    coalesce(shipping_city, billing_city, s.city, b.city) AS shipping_city
FROM imputed a
LEFT JOIN city_by_zip s ON s.zip_key = shipping_zip_imputed
LEFT JOIN city_by_zip b ON b.zip_key = billing_zip

SELECT
    account_id,
    mode(shipping_zip_imputed ORDER BY shipping_zip_imputed) AS shipping_zip_imputed,
    mode(shipping_city ORDER BY shipping_city) AS shipping_city
FROM account_address_repair
WHERE account_id IS NOT NULL
GROUP BY account_id

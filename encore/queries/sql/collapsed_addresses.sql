SELECT account_id, coalesce(z.level, 'other') AS zip_level, coalesce(c.level, 'other') AS city_level
FROM account_universe
LEFT JOIN canonical_address USING (account_id)
LEFT JOIN frequent_address_levels z ON z.field = 'zip' AND z.level = shipping_zip_imputed
LEFT JOIN frequent_address_levels c ON c.field = 'city' AND c.level = shipping_city

SELECT account_id, row_id, z.* EXCLUDE (zip_key)
FROM account_address_repair
SEMI JOIN first_account_rows USING (row_id)
LEFT JOIN zip_demographics z ON zip_key = shipping_zip_imputed

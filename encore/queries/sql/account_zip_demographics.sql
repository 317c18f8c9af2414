SELECT
    a.row_id,
    account_id,
    shipping_zip_imputed AS zip_key,
    lat,
    lon,
    taxreturns AS taxreturnsfiled,
    pop AS estimatedpopulation,
    wages AS totalwages
FROM account_address_repair a
LEFT JOIN (
    SELECT * FROM clean_zipcodes QUALIFY row_id = min(row_id) OVER (PARTITION BY zip_key)
) z ON z.zip_key = shipping_zip_imputed

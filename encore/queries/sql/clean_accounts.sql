SELECT
    row_id,
    $text(account_id) AS account_id,
    $zip(shipping_zip_code) AS shipping_zip,
    $text(shipping_city) AS shipping_city,
    $zip(billing_zip_code) AS billing_zip,
    $text(billing_city) AS billing_city,
    $number(amount_donated_2013) AS amount_donated_2013,
    $number(amount_donated_lifetime) AS amount_donated_lifetime,
    $number(no_donations_lifetime) AS no_donations_lifetime
FROM accounts

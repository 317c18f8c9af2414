WITH usable_headers AS (
    SELECT file_name, list(clean_name ORDER BY field_no) AS header
    FROM export_header_names
    GROUP BY file_name
    HAVING bool_or(clean_name = 'account_id') AND NOT bool_or(collides)
), judged AS (
    SELECT *, CASE
        WHEN header IS NULL THEN 'bad_header'
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) > len(header) THEN 'too_many_fields'
        ELSE 'ok'
    END AS status
    FROM export_fields
    LEFT JOIN usable_headers USING (file_name)
    WHERE NOT is_header
), found AS (
    SELECT
        row_id,
        fields[list_position(header, 'account_id')] AS account_id,
        fields[list_position(header, 'shipping_zip_code')] AS shipping_zip_code,
        fields[list_position(header, 'shipping_city')] AS shipping_city,
        fields[list_position(header, 'billing_zip_code')] AS billing_zip_code,
        fields[list_position(header, 'billing_city')] AS billing_city,
        fields[list_position(header, 'amount_donated_2013')] AS amount_donated_2013,
        fields[list_position(header, 'amount_donated_lifetime')] AS amount_donated_lifetime,
        fields[list_position(header, 'no_donations_lifetime')] AS no_donations_lifetime
    FROM judged
    WHERE status = 'ok'
)
SELECT
    row_id,
    file_name,
    status,
    $text(account_id) AS account_id,
    $text(shipping_zip_code) AS shipping_zip_code,
    $text(shipping_city) AS shipping_city,
    $text(billing_zip_code) AS billing_zip_code,
    $text(billing_city) AS billing_city,
    $number(amount_donated_2013) AS amount_donated_2013,
    $number(amount_donated_lifetime) AS amount_donated_lifetime,
    $number(no_donations_lifetime) AS no_donations_lifetime
FROM judged
LEFT JOIN found USING (row_id)

WITH named AS (
    SELECT *, replace(lower($trim(raw_name)), '.', '_') AS clean_name
    FROM (
        SELECT
            file_name,
            generate_subscripts(fields, 1)::INT AS field_no,
            unnest(fields) AS raw_name
        FROM export_fields
        WHERE is_header
    )
)
SELECT
    *,
    clean_name IN (
        'account_id', 'shipping_zip_code', 'shipping_city', 'billing_zip_code', 'billing_city',
        'amount_donated_2013', 'amount_donated_lifetime', 'no_donations_lifetime'
    ) AS is_known,
    count(*) OVER (PARTITION BY file_name, clean_name) > 1 AS collides
FROM named

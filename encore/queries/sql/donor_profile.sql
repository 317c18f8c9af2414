SELECT
    account_id,
    coalesce(amount_donated_2013, 0) AS don_amount_2013,
    coalesce(amount_donated_lifetime, 0) AS don_amount_lifetime,
    coalesce(no_donations_lifetime, 0) AS don_count_lifetime,
    (don_amount_lifetime > 0)::INT AS is_donor,
    coalesce(don_amount_lifetime / nullif(don_count_lifetime, 0), 0) AS avg_donation,
    (don_amount_lifetime > (
        SELECT quantile_cont(coalesce(amount_donated_lifetime, 0), 0.75) FROM clean_accounts
    ))::INT AS is_major_donor
FROM first_account_rows

WITH habits AS (
    SELECT
        account_id,
        label,
        sub_section_mode AS section,
        sub_package_mode AS package,
        tkt_marketing_source_mode AS channel
    FROM account_universe
    LEFT JOIN subscription_profile USING (account_id)
    LEFT JOIN ticket_profile USING (account_id)
    LEFT JOIN labelled_accounts USING (account_id)
), training AS (
    SELECT * FROM habits WHERE label IS NOT NULL
), filled AS (
    SELECT
        account_id,
        coalesce(section, (SELECT mode(section ORDER BY section) FROM training))
            AS sub_section_mode,
        coalesce(package, (SELECT mode(package ORDER BY package) FROM training))
            AS sub_package_mode,
        coalesce(channel, (SELECT mode(channel ORDER BY channel) FROM training))
            AS tkt_marketing_source_mode,
        list_count([section, package, channel]) AS known
    FROM habits
)
SELECT
    * EXCLUDE (known),
    (list_count([sub_section_mode, sub_package_mode, tkt_marketing_source_mode]) - known)::INT
        AS filled_count
FROM filled

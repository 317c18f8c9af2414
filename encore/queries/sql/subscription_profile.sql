SELECT
    *,
    sub_season_year_max AS sub_last_season,
    (2014 - sub_season_year_max) * 12 AS sub_months_since_last,
    sub_no_seats_sum AS sub_total_seats,
    sub_price_level_mean AS sub_avg_price,
    sub_season_year_count AS sub_counts,
    sub_location_nunique AS sub_freq_location,
    sub_section_mode AS sub_freq_section,
    sub_package_mode AS sub_freq_package,
    sub_season_year_mode AS sub_freq_season,
    sub_multiple_subs_num_mode AS sub_freq_subscribers
FROM subscription_statistics

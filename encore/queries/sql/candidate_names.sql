-- The features that models choose from, in the order of the feature table.
SELECT unnest(features) AS feature, generate_subscripts(features, 1) AS column_no
FROM (
    SELECT [
        'sub_season_year_max', 'sub_season_year_min', 'sub_season_year_count',
        'sub_season_year_nunique', 'sub_season_year_mode', 'sub_price_level_mean',
        'sub_price_level_max', 'sub_price_level_min', 'sub_no_seats_mean', 'sub_no_seats_sum',
        'sub_location_nunique', 'sub_multiple_subs_num_mode', 'sub_last_season',
        'sub_months_since_last', 'sub_total_seats', 'sub_avg_price', 'sub_counts',
        'sub_freq_location', 'sub_freq_season', 'sub_freq_subscribers',
        'tkt_season_year_count', 'tkt_season_year_nunique', 'tkt_season_year_max',
        'tkt_price_level_mode', 'tkt_no_seats_sum', 'tkt_no_seats_mode', 'tkt_set_mode',
        'tkt_multiple_tickets_num_mode',
        'don_amount_2013', 'don_amount_lifetime', 'don_count_lifetime', 'is_donor', 'avg_donation',
        'is_major_donor',
        'pop', 'wages', 'taxreturns', 'zip_avg_wage_per_return', 'zip_taxreturns_per_capita',
        'zip_wages_per_capita', 'lat', 'lon',
        'musician_mode_enc', 'location_mode_enc'
    ] AS features
)

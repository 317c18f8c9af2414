WITH counts AS (
    SELECT 'accounts' AS source, count(*) AS row_count, [
        ('shipping_zip_code', count($text(shipping_zip_code)), count($zip(shipping_zip_code))),
        ('billing_zip_code', count($text(billing_zip_code)), count($zip(billing_zip_code))),
        ('amount_donated_2013',
            count($text(amount_donated_2013)), count($number(amount_donated_2013))),
        ('amount_donated_lifetime',
            count($text(amount_donated_lifetime)), count($number(amount_donated_lifetime))),
        ('no_donations_lifetime',
            count($text(no_donations_lifetime)), count($number(no_donations_lifetime)))
    ] AS cells
    FROM accounts
    UNION ALL
    SELECT 'subscriptions', count(*), [
        ('season', count($text(season)), count($season(season))),
        ('price_level', count($text(price_level)), count($number(price_level))),
        ('no_seats', count($text(no_seats)), count($number(no_seats))),
        ('subscription_tier', count($text(subscription_tier)), count($number(subscription_tier))),
        ('multiple_subs', count($text(multiple_subs)), count($yes_no(multiple_subs)))
    ]
    FROM subscriptions
    UNION ALL
    SELECT 'tickets', count(*), [
        ('season', count($text(season)), count($season(season))),
        ('concert_set', count($text(concert_set)), count($number(concert_set))),
        ('price_level', count($text(price_level)), count($number(price_level))),
        ('no_seats', count($text(no_seats)), count($number(no_seats))),
        ('multiple_tickets', count($text(multiple_tickets)), count($yes_no(multiple_tickets)))
    ]
    FROM tickets
    UNION ALL
    SELECT 'concerts', count(*), [('season', count($text(season)), count($season(season)))]
    FROM concerts
    UNION ALL
    SELECT 'zipcodes', count(*), [
        ('zipcode', count($text(zipcode)), count($zip(zipcode))),
        ('lat', count(*) FILTER (NOT isnan(lat)), count($finite(lat))),
        ('lon', count(*) FILTER (NOT isnan(lon)), count($finite(lon))),
        ('taxreturnsfiled',
            count(*) FILTER (NOT isnan(taxreturnsfiled)), count($finite(taxreturnsfiled))),
        ('estimatedpopulation',
            count(*) FILTER (NOT isnan(estimatedpopulation)), count($finite(estimatedpopulation))),
        ('totalwages', count(*) FILTER (NOT isnan(totalwages)), count($finite(totalwages)))
    ]
    FROM zipcodes
    UNION ALL
    SELECT 'train_labels', count(*), [('label', count(label), count(*) FILTER (label IN (0, 1)))]
    FROM train_labels
)
SELECT
    source,
    cell[1] AS column_name,
    row_count,
    row_count - cell[2] AS missing_count,
    cell[3] AS valid_count,
    cell[2] - cell[3] AS unreadable_count
FROM (SELECT source, row_count, unnest(cells) AS cell FROM counts)

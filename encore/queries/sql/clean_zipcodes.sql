SELECT
    row_id,
    $zip(zipcode) AS zip_key,
    $text(city) AS city,
    lower($text(city)) AS city_key,
    coalesce(contains(kind, 'standard') OR kind = 's', false) AS is_standard,
    $finite(estimatedpopulation) AS pop,
    $finite(totalwages) AS wages,
    $finite(taxreturnsfiled) AS taxreturns,
    $finite(lat) AS lat,
    $finite(lon) AS lon
FROM (SELECT *, lower($trim(zipcodetype)) AS kind FROM zipcodes)

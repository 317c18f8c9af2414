SELECT
    zip_key,
    median(pop) AS pop,
    median(wages) AS wages,
    median(taxreturns) AS taxreturns,
    median(wages) / nullif(median(taxreturns), 0) AS zip_avg_wage_per_return,
    median(taxreturns) / nullif(median(pop), 0) AS zip_taxreturns_per_capita,
    median(wages) / nullif(median(pop), 0) AS zip_wages_per_capita,
    median(lat) AS lat,
    median(lon) AS lon
FROM clean_zipcodes
WHERE zip_key IS NOT NULL
GROUP BY zip_key

SELECT season_key, location_key, musician, count(*) AS spellings
FROM concert_triples
WHERE season_key IS NOT NULL AND location_key IS NOT NULL AND musician IS NOT NULL
GROUP BY ALL

SELECT * FROM candidate_values WHERE label IS NOT NULL

SELECT * FROM all_purchases WHERE season_year < 2014

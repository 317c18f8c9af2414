SELECT
    feature,
    row_number() OVER (ORDER BY round(abs(r), 9) DESC, column_no)::INT AS feature_rank,
    r
FROM label_correlations
JOIN candidate_names USING (feature)
QUALIFY feature_rank <= 10

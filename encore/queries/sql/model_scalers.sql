SELECT
    model,
    feature,
    median(feature_value) AS center,
    quantile_cont(feature_value, 0.75) - quantile_cont(feature_value, 0.25) AS width,
    if(width = 0, 1, width) AS spread
FROM model_training_rows
GROUP BY model, feature

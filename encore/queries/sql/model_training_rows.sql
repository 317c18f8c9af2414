-- Model 0 is fitted on all training accounts, and models 1 to 5 on all but their own fold.
SELECT *
FROM (
    SELECT *, unnest(range(6))::INT AS model
    FROM training_matrix
    JOIN stratified_folds USING (account_id, label)
)
WHERE model <> fold

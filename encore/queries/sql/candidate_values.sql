SELECT account_id, label, feature, value
FROM (SELECT account_id, try_cast(COLUMNS(* EXCLUDE (account_id)) AS DOUBLE) FROM account_features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (account_id))))
SEMI JOIN candidate_names USING (feature)
LEFT JOIN labelled_accounts USING (account_id)

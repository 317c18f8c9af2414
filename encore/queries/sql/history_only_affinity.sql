SELECT
    ever.account_id,
    past.musician_mode,
    past.location_mode,
    past.musician_mode IS DISTINCT FROM ever.musician_mode
        OR past.location_mode IS DISTINCT FROM ever.location_mode AS differs
FROM favorites ever
LEFT JOIN favorites_by_scope past ON past.scope = 'past' AND past.account_id = ever.account_id

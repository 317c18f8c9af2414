SELECT * EXCLUDE (scope) FROM favorites_by_scope WHERE scope = 'all'

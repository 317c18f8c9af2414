SELECT account_id, musician_mode, location_mode FROM favorites

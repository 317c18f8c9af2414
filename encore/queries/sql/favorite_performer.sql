SELECT account_id, musician_mode, exposures FROM favorites

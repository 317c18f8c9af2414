SELECT row_id, $text(id) AS account_id FROM score_requests

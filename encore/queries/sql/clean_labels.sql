SELECT row_id, $text(account_id) AS account_id, label FROM train_labels

SELECT row_number() OVER (ORDER BY row_id) AS line_no, id, predicted FROM ridge_answers

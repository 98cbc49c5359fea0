SELECT line_id, amount, round(amount, 2)::VARCHAR AS amount_text FROM posted_lines

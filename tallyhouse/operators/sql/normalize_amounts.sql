SELECT batch_id, line_no, text AS amount_text, value AS amount, value IS NULL AS rejected
FROM raw_lines l JOIN ${operators.amount_values} v ON v.text = l.amount

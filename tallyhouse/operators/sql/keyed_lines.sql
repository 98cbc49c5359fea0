-- Staged lines with their key and codes folded, and their values read.
SELECT l.* REPLACE (fold(entity_id) AS entity_id,
                    fold(period) AS period,
                    fold(statement_no) AS statement_no,
                    fold(sender_code) AS sender_code,
                    fold(receiver_code) AS receiver_code,
                    a.value AS amount,
                    d.value AS operation_date),
       l.amount AS amount_text,
       l.operation_date AS date_text
FROM raw_lines l
JOIN ${operators.amount_values} a ON a.text = l.amount
JOIN ${operators.date_values} d ON d.text = l.operation_date

SELECT entity_id, receiver_code, operation_date, count(*) AS line_count,
       sum(amount)::DECIMAL(29, 4) AS total_amount, min(line_id) AS first_line_id
FROM ${operators.ledger}
WHERE lower(trim(currency, ' ')) IN ('pln', 'zł', 'zl') AND amount > 0 AND amount < 15000
GROUP BY entity_id, receiver_code, operation_date
HAVING sum(amount) >= 15000

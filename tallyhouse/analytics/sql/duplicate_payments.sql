SELECT line_id, min(line_id) OVER copies AS first_line_id, entity_id, amount,
       count(*) OVER copies AS copy_count
FROM ${operators.ledger}
WHERE amount > 0
WINDOW copies AS (
    PARTITION BY entity_id, receiver_code, currency, amount, operation_date, description
)
QUALIFY first_line_id < line_id

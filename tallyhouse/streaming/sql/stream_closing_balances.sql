SELECT entity_id, count(*) AS line_count, sum(amount)::DECIMAL(29, 4) AS total_amount,
       max(operation_date) AS last_operation_date,
       (opening - sum(amount))::DECIMAL(29, 4) AS closing
FROM ${operators.ledger} JOIN ${operators.entity_figures} USING (entity_id)
GROUP BY entity_id, opening

SELECT entity_id, operation_date, count(*) AS line_count,
       sum(amount)::DECIMAL(29, 4) AS net_amount,
       (opening - sum(sum(amount)) OVER so_far)::DECIMAL(29, 4) AS balance,
       opening < sum(sum(amount)) OVER so_far AS is_overdrawn
FROM ${operators.ledger} JOIN ${operators.entity_figures} USING (entity_id)
GROUP BY entity_id, operation_date, opening
WINDOW so_far AS (PARTITION BY entity_id ORDER BY operation_date)

WITH winners AS MATERIALIZED ${operators.winning_batches}
SELECT l.entity_id, l.period, statement_no, operation_date, amount, currency, description,
       sender_code, receiver_code, NULL::BIGINT AS batch_id
FROM ${operators.ledger} l
ANTI JOIN winners w ON w.entity_id = fold(l.entity_id) AND w.period = fold(l.period)
UNION ALL
SELECT e.entity_id, l.period, spelled_no, operation_date, amount, currency, description,
       sender.code, receiver.code, l.batch_id
FROM ${operators.keyed_lines} l
JOIN ${operators.keyed_headers} USING (batch_id, entity_id, period, statement_no)
JOIN entities e ON fold(e.entity_id) = l.entity_id
JOIN accounts sender ON fold(sender.code) = sender_code
JOIN accounts receiver ON fold(receiver.code) = receiver_code
WHERE l.batch_id IN (SELECT batch_id FROM winners)

WITH lines AS ${operators.ledger},
senders AS (SELECT DISTINCT sender_code, entity_id FROM lines)
SELECT t.line_id, t.entity_id, t.amount, count(m.line_id) OVER transfer AS mirror_count,
       m.line_id AS mirror_line_id, m.entity_id AS mirror_entity_id,
       (m.operation_date - t.operation_date)::INTEGER AS lag_days
FROM lines t
LEFT JOIN lines m
    ON m.entity_id <> t.entity_id AND m.sender_code = t.receiver_code
    AND m.receiver_code = t.sender_code AND m.currency = t.currency AND m.amount = -t.amount
    AND abs(m.operation_date - t.operation_date) <= 3
WHERE t.amount > 0
  AND EXISTS (SELECT 1 FROM senders s
              WHERE s.sender_code = t.receiver_code AND s.entity_id <> t.entity_id)
WINDOW transfer AS (PARTITION BY t.line_id)
QUALIFY row_number() OVER (PARTITION BY t.line_id ORDER BY abs(lag_days), m.line_id) = 1

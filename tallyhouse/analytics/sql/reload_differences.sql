WITH winners AS MATERIALIZED (
    SELECT * FROM ${operators.winning_batches} w
    SEMI JOIN posted_statements s ON w.entity_id = fold(s.entity_id) AND w.period = fold(s.period)
)
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS stored_count,
       count(*) FILTER (is_new) AS new_count
FROM (SELECT batch_id, entity_id, period, statement_no, sender_code, receiver_code,
             operation_date, amount, currency, description, true AS is_new
      FROM ${operators.matching_lines} SEMI JOIN winners USING (batch_id)
      UNION ALL
      SELECT batch_id, w.entity_id, w.period, fold(statement_no), fold(sender_code),
             fold(receiver_code), operation_date, amount, currency, description, false
      FROM ${operators.ledger} l
      JOIN winners w ON w.entity_id = fold(l.entity_id) AND w.period = fold(l.period))
GROUP BY ALL
HAVING stored_count <> new_count

WITH verdicts AS MATERIALIZED ${operators.verdicts},
winners AS MATERIALIZED ${operators.winning_batches},
posted AS MATERIALIZED ${plans.post_staged_batches}
SELECT 'client_register' AS table_name,
       (SELECT count(*) FROM client_register) + count(*) AS row_count,
       NULL::DECIMAL(29, 4) AS total
FROM (SELECT fold(client_name), fold(tax_id)
      FROM raw_headers WHERE batch_id IN (SELECT batch_id FROM verdicts WHERE fault IS NULL)
      EXCEPT
      SELECT fold(client_name), fold(tax_id) FROM client_register)
UNION ALL
SELECT 'posted_statements',
       count(*) + (SELECT count(*) FROM raw_headers SEMI JOIN winners USING (batch_id)), NULL
FROM posted_statements s
ANTI JOIN winners w ON w.entity_id = fold(s.entity_id) AND w.period = fold(s.period)
UNION ALL
SELECT 'posted_lines', count(*), sum(amount)::DECIMAL(29, 4)
FROM (SELECT amount FROM posted
      UNION ALL
      SELECT amount FROM posted_lines ANTI JOIN posted_statements USING (statement_id))
UNION ALL
SELECT 'balances', count(*), sum(opening - coalesce(spent, 0))::DECIMAL(29, 4)
FROM balances
LEFT JOIN (SELECT entity_id, sum(amount) AS spent FROM posted GROUP BY ALL) USING (entity_id)
UNION ALL
SELECT 'error_events', count(fault), NULL FROM verdicts

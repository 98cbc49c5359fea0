SELECT ['entity_period', 'entity', 'period', 'all'][grouping(entity_id, period) + 1] AS grain,
       currency, entity_id, period, count(*) AS line_count,
       count(DISTINCT statement_id) AS statement_count,
       debit_sum(amount) AS debits, credit_sum(amount) AS credits
FROM (SELECT * REPLACE (fold(currency) AS currency) FROM ${operators.ledger})
GROUP BY currency, CUBE (entity_id, period)

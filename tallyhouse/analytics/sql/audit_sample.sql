SELECT line_id, entity_id, currency, amount, running_total::DECIMAL(29, 4) AS running_total,
       (floor(running_total + 50000)::HUGEINT // 100000
        - floor(running_total - abs(amount) + 50000)::HUGEINT // 100000)::BIGINT AS hit_count
FROM (SELECT *, sum(abs(amount)) OVER (PARTITION BY entity_id, currency
                                       ORDER BY operation_date, line_id) AS running_total
      FROM ${operators.ledger})
WHERE hit_count > 0

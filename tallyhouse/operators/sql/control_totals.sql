SELECT entity_id, period, count(line_id) AS line_count,
       count(*) FILTER (line_id IN (SELECT line_id FROM ${operators.listed_lines})) AS control_count,
       debit_sum(amount) AS month_debits, credit_sum(amount) AS month_credits,
       spent::DECIMAL(29, 4) AS all_period_total
FROM posted_statements
LEFT JOIN posted_lines USING (statement_id)
JOIN (SELECT entity_id, coalesce(sum(amount), 0) AS spent
      FROM posted_statements LEFT JOIN posted_lines USING (statement_id)
      GROUP BY ALL) USING (entity_id)
GROUP BY entity_id, period, spent

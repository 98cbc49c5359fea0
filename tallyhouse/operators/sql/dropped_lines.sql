SELECT batch_id, entity_id, period, statement_no, count(*) AS line_count,
       count(*) - count(amount) AS unreadable_count,
       coalesce(sum(amount), 0)::DECIMAL(29, 4) AS total_amount
FROM ${operators.keyed_lines}
ANTI JOIN ${operators.keyed_headers} USING (batch_id, entity_id, period, statement_no)
GROUP BY ALL

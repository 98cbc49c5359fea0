WITH loaded AS MATERIALIZED (SELECT * FROM ${plans.import_batches} WHERE status = 'loaded')
SELECT e.entity_id, period, batch_id, statement_count, line_count, total_amount
FROM loaded JOIN entities e ON fold(e.entity_id) = loaded.entity_id
UNION ALL
SELECT s.entity_id, s.period, NULL, count(DISTINCT statement_id), count(line_id),
       coalesce(sum(amount), 0)::DECIMAL(29, 4)
FROM posted_statements s
LEFT JOIN posted_lines USING (statement_id)
ANTI JOIN loaded ON loaded.entity_id = fold(s.entity_id) AND loaded.period = fold(s.period)
GROUP BY s.entity_id, s.period

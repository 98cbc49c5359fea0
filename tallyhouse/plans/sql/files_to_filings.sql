-- Leaves out the file's path.
SELECT entity_id, period, batch_id, line_count AS line_elements, lines_total,
       round(m.spent, 2)::VARCHAR AS debit_total, (opening - m.spent)::DECIMAL(29, 4) AS closing
FROM (SELECT *, sum(total_amount) OVER (PARTITION BY entity_id) AS spent
      FROM ${streaming.import_inbox_stream}) m
JOIN (SELECT batch_id, sum(round(amount, 2))::DECIMAL(29, 2) AS lines_total
      FROM ${plans.imported_lines} GROUP BY ALL) USING (batch_id)
LEFT JOIN ${operators.entity_figures} USING (entity_id)
WHERE is_period(period)

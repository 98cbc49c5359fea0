-- Leaves out the file's path.
SELECT entity_id, period, 1 AS correction_no, batch_id, count(*) AS line_elements,
       sum(round(amount, 2))::DECIMAL(29, 2) AS lines_total,
       round(p.spent, 2)::VARCHAR AS debit_total, (opening - p.spent)::DECIMAL(29, 4) AS closing
FROM (SELECT *, sum(amount) OVER (PARTITION BY entity_id) AS spent
      FROM ${plans.post_staged_batches}) p
JOIN ${operators.requested_filings} USING (entity_id, period)
LEFT JOIN ${operators.entity_figures} USING (entity_id)
WHERE batch_id IS NOT NULL
GROUP BY entity_id, period, batch_id, p.spent, opening

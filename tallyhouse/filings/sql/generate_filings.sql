-- Leaves out the file's path.
SELECT entity_id, period, ${operators.overall_account} AS account_no,
       (opening - spent)::DECIMAL(29, 4) AS closing,
       count(line_id) AS line_elements, count(line_id) AS control_count,
       coalesce(sum(round(amount, 2)), 0)::DECIMAL(29, 2) AS lines_total,
       round(coalesce(spent, 0), 2)::VARCHAR AS debit_total
FROM ${operators.requested_filings}
LEFT JOIN ${operators.entity_figures} USING (entity_id)
LEFT JOIN ${operators.listed_lines} USING (entity_id, period)
GROUP BY entity_id, period, opening, spent

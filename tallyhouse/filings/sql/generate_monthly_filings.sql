-- Leaves out the file's path.
WITH months AS (
    SELECT entity_id, period, sum(amount) AS net,
           debit_sum(amount) AS debits, credit_sum(amount) AS credits
    FROM ${operators.ledger}
    GROUP BY entity_id, period
),
opened AS (
    SELECT t.*,
           f.opening - coalesce((SELECT sum(net) FROM months m
                                 WHERE m.entity_id = t.entity_id AND m.period < t.period), 0) AS start
    FROM ${operators.reporting_accounts} t
    LEFT JOIN ${operators.entity_figures} f USING (entity_id)
)
SELECT entity_id, period, filing_account_no AS account_no,
       start::DECIMAL(29, 4) AS opening, (start - coalesce(net, 0))::DECIMAL(29, 4) AS closing,
       line_elements,
       round(coalesce(debits, 0), 2)::DECIMAL(29, 2) AS debit_total,
       round(coalesce(credits, 0), 2)::DECIMAL(29, 2) AS credit_total
FROM opened
JOIN ${filings.generate_filings} USING (entity_id, period)
LEFT JOIN months USING (entity_id, period)

SELECT entity_id, period, coalesce(nullif(upper(trim(l.currency, ' ')), ''), 'unknown') AS currency,
       count(*) AS line_count, debit_sum(amount) AS debits, credit_sum(amount) AS credits
FROM ${operators.listed_lines} l
JOIN ${operators.requested_filings} USING (entity_id, period)
WHERE lower(trim(l.currency, ' ')) NOT IN ('pln', 'zł', 'zl')
GROUP BY 1, 2, 3

-- Leaves out the segment.
SELECT entity_id, ln(count(*)) AS log_lines, ln(1 + avg(abs(amount))) AS log_amount,
       avg((amount < 0)::INTEGER) AS credit_share,
       avg((currency <> 'PLN')::INTEGER) AS foreign_share
FROM ${operators.ledger}
GROUP BY entity_id

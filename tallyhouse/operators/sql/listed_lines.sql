-- The lines that filings list.
SELECT l.*, c.client_name, a.account_no
FROM ${operators.ledger} l
JOIN client_register c USING (client_id)
JOIN entities e USING (entity_id)
JOIN accounts a ON a.code = l.receiver_code

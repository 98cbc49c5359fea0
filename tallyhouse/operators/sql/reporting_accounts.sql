WITH sent AS (
    SELECT DISTINCT entity_id, period, account_no
    FROM ${operators.ledger} JOIN accounts ON code = sender_code
)
SELECT entity_id, period, account_no,
       (SELECT max(s.account_no) FROM sent s
        WHERE s.entity_id = t.entity_id AND s.period = t.period) AS filing_account_no,
       EXISTS (SELECT 1 FROM sent s
               WHERE s.entity_id = t.entity_id AND s.account_no = t.account_no) AS is_own
FROM (SELECT *, ${operators.overall_account} AS account_no FROM ${operators.requested_filings}) t

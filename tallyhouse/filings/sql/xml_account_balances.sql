-- Leaves out the XML.
SELECT entity_id, ${operators.overall_account} AS account_no,
       opening::VARCHAR AS opening_text, closing::VARCHAR AS closing_text
FROM entities LEFT JOIN ${operators.closing_balances} USING (entity_id)

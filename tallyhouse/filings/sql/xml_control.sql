-- Leaves out the XML.
SELECT entity_id, period, control_count AS row_count, debit_total, '0' AS credit_total
FROM ${filings.generate_filings}

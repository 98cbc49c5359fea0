SELECT entity_id, period,
       row_number() OVER (PARTITION BY entity_id, period ORDER BY l.statement_no, line_id)
           AS line_position,
       xml_text(statement_no) AS statement_no, operation_date,
       xml_text(client_name) AS client_name, xml_text(description) AS description,
       round(amount, 2)::DECIMAL(29, 2) AS amount, xml_text(account_no) AS account_no
FROM ${operators.listed_lines} l
JOIN ${operators.requested_filings} USING (entity_id, period)

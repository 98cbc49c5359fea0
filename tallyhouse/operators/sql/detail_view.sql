SELECT line_id, entity_id, period, statement_id AS wb_id, statement_no AS wb_no,
       account_no AS klient_iban, description AS item_desc, currency,
       strftime(operation_date, '%Y-%m-%d') AS date_operation,
       round(amount, 2)::VARCHAR AS value, client_name AS kli_name
FROM ${operators.listed_lines}

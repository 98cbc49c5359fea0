SELECT period, entity_id AS src, strftime(issued_on, '%Y-%m-%d') AS bank_sta,
       statement_no AS bank_no, client_name AS cust_name, c.address AS cust_addr,
       entity_name AS seler_name, seat.address AS seler_addr, account_no AS iban_no,
       '' AS seler_reason, 'WB' AS bank_type, '' AS corr_reason, '' AS corr_no, '' AS corr_period
FROM ${operators.ledger}
JOIN client_register c USING (client_id)
JOIN entities USING (entity_id)
JOIN ${operators.add_entity_address} seat USING (entity_id)
JOIN accounts ON code = sender_code

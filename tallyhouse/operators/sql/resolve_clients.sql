SELECT batch_id, statement_no, client_name, tax_id, client_id, coalesce(matches, 0) AS match_count
FROM raw_headers
LEFT JOIN ${operators.newest_clients} ON name_key = fold(client_name) AND tax_key = fold(tax_id)

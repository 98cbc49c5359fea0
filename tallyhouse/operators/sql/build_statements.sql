WITH dates AS ${operators.date_values}
SELECT batch_id, entity_id, period, statement_no,
       f.value AS date_from, t.value AS date_to, i.value AS issued_on, client_id,
       f.value IS NOT NULL AND t.value IS NOT NULL AND i.value IS NOT NULL
           AND client_id IS NOT NULL AS is_complete
FROM ${operators.keyed_headers} h
JOIN dates f ON f.text = h.date_from
JOIN dates t ON t.text = h.date_to
JOIN dates i ON i.text = h.issued_on
LEFT JOIN ${operators.newest_clients} ON name_key = fold(client_name) AND tax_key = fold(tax_id)

SELECT entity_id,
       row_number() OVER (PARTITION BY entity_id ORDER BY sum(amount) DESC, tax_id)::INTEGER
           AS client_rank,
       tax_id, newest_name AS client_name, count(*) AS line_count,
       sum(amount)::DECIMAL(29, 4) AS paid,
       sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY entity_id))::DOUBLE AS paid_share
FROM ${operators.ledger}
JOIN (SELECT *, arg_max(client_name, client_id) OVER (PARTITION BY tax_id) AS newest_name
      FROM client_register) USING (client_id)
WHERE amount > 0 AND currency = 'PLN'
GROUP BY entity_id, tax_id, newest_name
QUALIFY client_rank <= 5

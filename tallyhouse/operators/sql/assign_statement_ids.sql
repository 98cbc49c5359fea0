SELECT *,
       (SELECT coalesce(max(statement_id), 0) FROM posted_statements)
           + row_number() OVER (ORDER BY batch_id, entity_id, period, statement_no) AS statement_id
FROM (SELECT DISTINCT batch_id, entity_id, period, statement_no FROM ${operators.keyed_headers})

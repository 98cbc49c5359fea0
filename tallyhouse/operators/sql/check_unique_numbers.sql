SELECT DISTINCT batch_id, entity_id, statement_no, period,
       count(*) OVER (PARTITION BY batch_id, statement_no) AS repeat_count
FROM ${operators.keyed_headers}
QUALIFY repeat_count > 1

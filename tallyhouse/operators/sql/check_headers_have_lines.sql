SELECT batch_id, entity_id, period, statement_no,
       format('Podm:{} / NUM:{} / MIES:{}', entity_id, statement_no, period) AS detail
FROM ${operators.keyed_headers}
ANTI JOIN ${operators.keyed_lines} USING (batch_id, entity_id, period, statement_no)

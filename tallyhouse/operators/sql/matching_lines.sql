-- The staged lines that have a header.
SELECT * FROM ${operators.keyed_lines} l
SEMI JOIN ${operators.keyed_headers} h USING (batch_id, entity_id, period, statement_no)

-- Leaves out the XML.
SELECT line_id, entity_id, period,
       row_number() OVER (PARTITION BY entity_id, period ORDER BY statement_no, line_id)
           AS line_position,
       round(amount, 2)::VARCHAR AS amount_text
FROM ${operators.listed_lines}

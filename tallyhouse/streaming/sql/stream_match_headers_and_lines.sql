SELECT batch_id, entity_id, period, statement_no,
       coalesce(headers, 0) AS header_count, coalesce(lines, 0) AS line_count,
       CASE WHEN headers IS NULL THEN 'no_header'
            WHEN headers > 1 THEN 'repeated_header'
            WHEN lines IS NULL THEN 'no_lines'
            ELSE 'complete' END AS status
FROM (SELECT batch_id, entity_id, period, statement_no, count(*) AS headers
      FROM ${operators.keyed_headers} GROUP BY ALL)
FULL JOIN (SELECT batch_id, entity_id, period, statement_no, count(*) AS lines
           FROM ${operators.keyed_lines} GROUP BY ALL)
    USING (batch_id, entity_id, period, statement_no)

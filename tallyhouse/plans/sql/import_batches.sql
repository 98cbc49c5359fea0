-- The waiting batches take the place of the staged ones, so that the same checks apply.
WITH raw_headers AS MATERIALIZED ${sources.read_header_files},
raw_lines AS MATERIALIZED ${sources.read_line_files},
batches AS (SELECT * REPLACE (NOT staged AS staged) FROM main.batches),
judged AS MATERIALIZED (
    SELECT * REPLACE (
        if(batch_id IN (SELECT batch_id FROM ${sources.quarantine_file_records}), 0, fault) AS fault)
    FROM ${operators.verdicts}
)
SELECT batch_id,
       if(batch_id = max(batch_id) OVER (PARTITION BY entity_id, period), 'loaded', 'superseded')
           AS status,
       fault, entity_id, period,
       (SELECT count(*) FROM raw_headers h WHERE h.batch_id = j.batch_id) AS statement_count,
       line_count,
       (SELECT count(*) FROM raw_lines l WHERE l.batch_id = j.batch_id) - line_count
           AS dropped_lines,
       total_amount
FROM judged j
JOIN (SELECT batch_id, count(*) AS line_count, sum(amount)::DECIMAL(29, 4) AS total_amount
      FROM ${operators.matching_lines} GROUP BY ALL) USING (batch_id)
WHERE fault IS NULL
UNION ALL BY NAME
SELECT batch_id, 'rejected' AS status, fault FROM judged WHERE fault IS NOT NULL

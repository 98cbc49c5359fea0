-- The waiting batches take the place of the staged ones, so that the same checks apply.
WITH raw_headers AS MATERIALIZED ${sources.read_header_files},
batches AS (SELECT * REPLACE (NOT staged AS staged) FROM main.batches),
judged AS (
    SELECT * REPLACE (
        CASE WHEN batch_id IN (SELECT batch_id FROM ${sources.quarantine_file_records}
                               WHERE file_kind = 'header') THEN 0
             WHEN fault <= 6 THEN fault END AS fault)
    FROM ${operators.verdicts}
)
SELECT batch_id, fault,
       if(fault = 0, 0, (SELECT count(*) FROM raw_headers h WHERE h.batch_id = j.batch_id))
           AS staged_rows,
       if(fault IS NULL, entity_id, NULL) AS entity_id, if(fault IS NULL, period, NULL) AS period
FROM judged j

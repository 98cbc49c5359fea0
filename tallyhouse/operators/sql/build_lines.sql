SELECT batch_id, entity_id, period, statement_no,
       row_number() OVER (
           PARTITION BY batch_id, entity_id, period, statement_no
           ORDER BY CASE WHEN regexp_full_match(line_no, '[0-9]{1,10}')
                         THEN try_cast(line_no AS BIGINT) END NULLS LAST,
                    operation_date, amount, description, currency, sender_code, receiver_code
       )::INTEGER AS line_seq,
       operation_date, amount, description, currency, sender_code, receiver_code
FROM ${operators.matching_lines}
WHERE amount IS NOT NULL AND operation_date IS NOT NULL

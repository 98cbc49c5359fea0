SELECT batch_id, fields[1] AS line_no, fields[2] AS entity_id, fields[3] AS period,
       fields[4] AS statement_no, fields[5] AS operation_date, fields[6] AS currency,
       fields[7] AS amount, fields[8] AS description, fields[9] AS sender_code,
       fields[10] AS receiver_code, fields[11] AS counterparty_name,
       fields[12] AS counterparty_tax_id
FROM ${sources.file_records}
WHERE file_kind = 'line' AND reason IS NULL

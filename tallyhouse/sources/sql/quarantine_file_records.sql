SELECT batch_id, file_kind, record_no, byte_count, reason,
       CASE WHEN reason <> 'too_wide' THEN NULL
            WHEN file_kind = 'header'
                THEN ['entity_id', 'period', 'statement_no', 'date_from', 'date_to', 'issued_on',
                      'client_name', 'tax_id', 'form_code', 'office_code', 'schema_version'][wide]
            ELSE ['line_no', 'entity_id', 'period', 'statement_no', 'operation_date', 'currency',
                  'amount', 'description', 'sender_code', 'receiver_code', 'counterparty_name',
                  'counterparty_tax_id'][wide] END AS column_name
FROM ${sources.file_records}
WHERE reason IS NOT NULL
UNION ALL
SELECT batch_id, 'header', 0, 0, 'missing_file', NULL
FROM main.batches WHERE NOT staged AND header_file IS NULL
UNION ALL
SELECT batch_id, 'line', 0, 0, 'missing_file', NULL
FROM main.batches WHERE NOT staged AND line_file IS NULL

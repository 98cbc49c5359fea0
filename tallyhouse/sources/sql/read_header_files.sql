SELECT batch_id, fields[1] AS entity_id, fields[2] AS period, fields[3] AS statement_no,
       fields[4] AS date_from, fields[5] AS date_to, fields[6] AS issued_on,
       fields[7] AS client_name, fields[8] AS tax_id, fields[9] AS form_code,
       fields[10] AS office_code, fields[11] AS schema_version
FROM ${sources.file_records}
WHERE file_kind = 'header' AND reason IS NULL

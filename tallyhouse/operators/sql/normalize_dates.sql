SELECT batch_id, column_name, text AS date_text, value AS date_value, value IS NULL AS rejected
FROM (SELECT batch_id, 'date_from' AS column_name, date_from AS text FROM raw_headers
      UNION ALL SELECT batch_id, 'date_to', date_to FROM raw_headers
      UNION ALL SELECT batch_id, 'issued_on', issued_on FROM raw_headers
      UNION ALL SELECT batch_id, 'operation_date', operation_date FROM raw_lines)
JOIN ${operators.date_values} USING (text)

WITH matching AS ${operators.matching_lines}
SELECT batch_id, column_name, bad_value, count(*) AS row_count
FROM (SELECT batch_id, column_name, date_text AS bad_value
      FROM ${operators.normalize_dates}
      WHERE rejected AND column_name <> 'operation_date'
      UNION ALL
      SELECT batch_id, 'tax_id', tax_id FROM raw_headers
      WHERE fold(tax_id) NOT IN (SELECT fold(a.tax_id) FROM addresses a)
      UNION ALL
      SELECT batch_id, 'operation_date', date_text FROM matching WHERE operation_date IS NULL
      UNION ALL
      SELECT batch_id, 'amount', amount_text FROM matching WHERE amount IS NULL)
GROUP BY ALL

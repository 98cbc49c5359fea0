SELECT table_name, tax_id, count(*) AS row_count, bare_tax_id(tax_id) AS bare_tax_id
FROM (SELECT 'entities' AS table_name, tax_id FROM entities
      UNION ALL SELECT 'addresses', tax_id FROM addresses
      UNION ALL SELECT 'raw_headers', tax_id FROM raw_headers
      UNION ALL SELECT 'raw_lines', counterparty_tax_id FROM raw_lines)
GROUP BY table_name, tax_id

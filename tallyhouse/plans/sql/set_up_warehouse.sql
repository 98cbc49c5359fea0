SELECT table_name, n AS rows_first, n AS rows_second
FROM (SELECT 'entities' AS table_name, count(*) AS n FROM entities
      UNION ALL SELECT 'report_versions', count(*) FROM report_versions
      UNION ALL SELECT 'accounts', count(DISTINCT fold(code)) FROM accounts
      UNION ALL SELECT 'addresses', count(DISTINCT fold(tax_id)) FROM addresses
      UNION ALL SELECT 'balances', count(DISTINCT fold(entity_id)) FROM balances
      UNION ALL SELECT unnest(['client_register', 'posted_statements', 'posted_lines',
                               'raw_headers', 'raw_lines', 'error_events', 'error_details']), 0)

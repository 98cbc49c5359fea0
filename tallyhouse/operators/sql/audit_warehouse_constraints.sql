WITH cells AS (
    SELECT 'entities' AS table_name, entity_id AS row_key,
           unnest(['entity_id', 'tax_id', 'entity_name', 'country_code', 'country', 'province',
                   'county', 'commune', 'street', 'house_no', 'flat_no', 'city', 'postcode',
                   'office_code']) AS column_name,
           unnest([entity_id, tax_id, entity_name, country_code, country, province, county,
                   commune, street, house_no, flat_no, city, postcode, office_code]) AS value,
           unnest([4, 20, 100, 2, 40, 40, 40, 40, 40, 10, 40, 40, 6, 5]) AS width
    FROM entities
    UNION ALL
    SELECT 'accounts', code, unnest(['code', 'account_no']), unnest([code, account_no]),
           unnest([10, 26])
    FROM accounts
    UNION ALL
    SELECT 'addresses', tax_id, unnest(['tax_id', 'city', 'street']),
           unnest([tax_id, city, street]), unnest([20, 30, 30])
    FROM addresses
    UNION ALL
    SELECT 'balances', entity_id, 'entity_id', entity_id, 4 FROM balances
    UNION ALL
    SELECT 'client_register', client_id::VARCHAR,
           unnest(['client_name', 'address', 'tax_id', 'client_id']),
           unnest([client_name, address, tax_id, client_id::VARCHAR]), unnest([100, 210, 20])
    FROM client_register
    UNION ALL
    SELECT 'report_versions', report_type, unnest(['report_type', 'from_period', 'handler_name']),
           unnest([report_type, from_period, handler_name]), unnest([20, 6, 150])
    FROM report_versions
    UNION ALL
    SELECT 'posted_statements', statement_id::VARCHAR,
           unnest(['entity_id', 'period', 'statement_no', 'statement_id', 'client_id', 'date_from',
                   'date_to', 'issued_on']),
           unnest([entity_id, period, statement_no, statement_id::VARCHAR, client_id::VARCHAR,
                   date_from::VARCHAR, date_to::VARCHAR, issued_on::VARCHAR]),
           unnest([4, 6, 20])
    FROM posted_statements
    UNION ALL
    SELECT 'posted_lines', line_id::VARCHAR,
           unnest(['description', 'sender_code', 'receiver_code', 'currency', 'line_id',
                   'statement_id', 'amount', 'operation_date']),
           unnest([description, sender_code, receiver_code, currency, line_id::VARCHAR,
                   statement_id::VARCHAR, amount::VARCHAR, operation_date::VARCHAR]),
           unnest([100, 10, 10, 10])
    FROM posted_lines
),
keys(table_name, column_name) AS (
    VALUES ('entities', 'entity_id'), ('accounts', 'code'), ('addresses', 'tax_id'),
           ('balances', 'entity_id'), ('client_register', 'client_id'),
           ('posted_statements', 'statement_id'), ('posted_lines', 'line_id')
),
links(table_name, column_name, parent) AS (
    VALUES ('balances', 'entity_id', 'entities'), ('posted_statements', 'entity_id', 'entities'),
           ('client_register', 'tax_id', 'addresses'),
           ('posted_statements', 'client_id', 'client_register'),
           ('posted_lines', 'statement_id', 'posted_statements'),
           ('posted_lines', 'sender_code', 'accounts'), ('posted_lines', 'receiver_code', 'accounts')
),
key_cells AS (SELECT * FROM cells SEMI JOIN keys USING (table_name, column_name))
SELECT table_name, row_key, column_name, if(value IS NULL, 'null', 'too_wide') AS problem
FROM cells WHERE value IS NULL OR length(value) > width
UNION ALL
SELECT table_name, row_key, column_name, 'repeated_key'
FROM key_cells QUALIFY count(*) OVER (PARTITION BY table_name, row_key) > 1
UNION ALL
SELECT 'report_versions', report_type, 'report_type', 'repeated_key'
FROM report_versions QUALIFY count(*) OVER (PARTITION BY report_type, from_period) > 1
UNION ALL
SELECT c.table_name, c.row_key, c.column_name, 'no_parent'
FROM (SELECT * FROM cells JOIN links USING (table_name, column_name)) c
ANTI JOIN key_cells k ON k.table_name = c.parent AND k.value = c.value

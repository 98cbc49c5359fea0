WITH tax_ids AS (SELECT entity_id, bare_tax_id(tax_id) AS id FROM entities)
SELECT * FROM (
    SELECT 'entities' AS table_name, entity_id AS row_key, id AS identifier,
           CASE WHEN NOT regexp_full_match(id, '[0-9]{10}') THEN 'bad_format'
                WHEN list_sum([try_cast(id[i] AS INTEGER) * [6, 5, 7, 2, 3, 4, 5, 6, 7][i]
                               FOR i IN range(1, 10)]) % 11 <> try_cast(id[10] AS INTEGER)
                    THEN 'bad_check_digit' END AS problem
    FROM tax_ids
    UNION ALL
    SELECT 'accounts', code, account_no,
           CASE WHEN NOT regexp_full_match(account_no, '[0-9]{26}') THEN 'bad_format'
                WHEN try_cast(account_no[3:] || '2521' || account_no[:2] AS HUGEINT) % 97 <> 1
                    THEN 'bad_check_digit' END
    FROM accounts
)
WHERE problem IS NOT NULL

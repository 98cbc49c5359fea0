-- Every offender against every check.
SELECT batch_id, 1 AS fault, '0 rows in raw_headers' AS detail FROM ${operators.check_not_empty}
UNION ALL
SELECT batch_id, if(column_name = 'entity_id', 2, 3), found_value
FROM ${operators.check_single_entity_and_period}
UNION ALL
SELECT batch_id, 4, entity_id FROM ${operators.check_known_entity}
UNION ALL
SELECT batch_id, 5, period FROM ${operators.check_closed_period}
UNION ALL
SELECT batch_id, 6,
       format('Podm:{} / NUM:{} / MIES:{}  / Ile razy:{}',
              entity_id, statement_no, period, repeat_count)
FROM ${operators.check_unique_numbers}
UNION ALL
SELECT batch_id, 7, detail FROM ${operators.check_headers_have_lines}
UNION ALL
SELECT batch_id, if(side = 'sender', 8, 9), code FROM ${operators.check_account_codes}
UNION ALL
SELECT batch_id, 10, bad_value FROM ${operators.check_load_constraints}

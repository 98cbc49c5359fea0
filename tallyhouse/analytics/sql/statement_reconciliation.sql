SELECT statement_id, entity_id, period, count(line_id) AS line_count,
       debit_sum(amount) AS debits, credit_sum(amount) AS credits,
       count(DISTINCT currency) AS currency_count,
       count(*) FILTER (operation_date < date_from OR operation_date > date_to) AS outside_count,
       count(*) OVER (PARTITION BY entity_id, period, statement_no) > 1 AS number_repeated
FROM posted_statements LEFT JOIN posted_lines USING (statement_id)
GROUP BY statement_id, entity_id, period, statement_no

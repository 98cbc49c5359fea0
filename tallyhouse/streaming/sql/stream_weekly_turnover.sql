SELECT sender_code, currency, date_trunc('week', operation_date)::DATE AS week_start,
       count(*) AS line_count, debit_sum(amount) AS debits, credit_sum(amount) AS credits
FROM posted_lines
GROUP BY sender_code, currency, week_start

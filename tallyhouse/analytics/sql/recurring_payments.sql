SELECT entity_id, receiver_code, currency, amount,
       strftime(min(operation_date), '%Y%m') AS first_month,
       strftime(max(operation_date), '%Y%m') AS last_month,
       count(DISTINCT month)::INTEGER AS month_count, count(*) AS line_count
FROM (SELECT *, year(operation_date) * 12 + month(operation_date) AS month,
             month - dense_rank() OVER (
                 PARTITION BY entity_id, receiver_code, currency, amount ORDER BY month) AS run
      FROM ${operators.ledger}
      WHERE amount > 0)
GROUP BY entity_id, receiver_code, currency, amount, run
HAVING month_count >= 3

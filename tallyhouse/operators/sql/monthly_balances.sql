WITH lines AS (SELECT * FROM ${operators.ledger} WHERE is_period(period)),
calendar AS (
    SELECT entity_id,
           strftime(unnest(generate_series(try_strptime(min(period), '%Y%m'),
                                           try_strptime(max(period), '%Y%m'),
                                           INTERVAL 1 MONTH)), '%Y%m') AS period
    FROM lines GROUP BY entity_id
),
months AS (
    SELECT entity_id, period, count(line_id) AS line_count,
           debit_sum(amount) AS debits, credit_sum(amount) AS credits
    FROM calendar LEFT JOIN lines USING (entity_id, period)
    GROUP BY entity_id, period
)
SELECT months.*,
       (f.opening - sum(debits - credits) OVER so_far + debits - credits)::DECIMAL(29, 4) AS opening,
       (f.opening - sum(debits - credits) OVER so_far)::DECIMAL(29, 4) AS closing
FROM months JOIN ${operators.entity_figures} f USING (entity_id)
WINDOW so_far AS (PARTITION BY entity_id ORDER BY period)

-- Leaves out the forecast.
WITH months AS (
    SELECT entity_id, period, sum(amount) AS debits, max(period) OVER () AS newest
    FROM ${operators.ledger}
    WHERE amount > 0 AND currency = 'PLN' AND is_period(period)
    GROUP BY entity_id, period
)
SELECT entity_id, newest AS period,
       (count(*) FILTER (months.period < newest))::INTEGER AS history_months,
       (sum(debits) FILTER (months.period = newest))::DECIMAL(29, 4) AS actual_debits
FROM months
GROUP BY entity_id, newest
HAVING history_months > 0

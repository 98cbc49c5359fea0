WITH shifts AS MATERIALIZED (
    SELECT entity_id, period, batch_id, coalesce(stored, 0) - staged AS shift
    FROM ${operators.winning_batches}
    JOIN (SELECT batch_id, sum(amount) AS staged FROM ${operators.matching_lines} GROUP BY ALL)
        USING (batch_id)
    LEFT JOIN (SELECT fold(l.entity_id) AS entity_id, fold(l.period) AS period, sum(amount) AS stored
               FROM ${operators.ledger} l GROUP BY ALL) USING (entity_id, period)
)
SELECT t.entity_id, t.period, max(s.batch_id) FILTER (s.period = t.period) AS batch_id,
       coalesce(sum(shift) FILTER (s.period < t.period), 0)::DECIMAL(29, 4) AS opening_change,
       sum(shift)::DECIMAL(29, 4) AS closing_change
FROM ${operators.requested_filings} t
JOIN shifts s ON s.entity_id = fold(t.entity_id) AND s.period <= t.period
GROUP BY t.entity_id, t.period
HAVING bool_or(s.period = t.period) OR opening_change <> 0

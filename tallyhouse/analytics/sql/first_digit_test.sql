WITH digits AS (
    SELECT entity_id, left(abs(amount)::VARCHAR, 1)::INTEGER AS digit, count(*) AS n
    FROM ${operators.ledger}
    WHERE abs(amount) >= 10
    GROUP BY ALL
),
gaps AS (
    SELECT entity_id, digit, line_count, coalesce(n, 0) / line_count - log10(1 + 1 / digit) AS gap
    FROM (SELECT entity_id, sum(n)::BIGINT AS line_count, unnest(range(1, 10))::INTEGER AS digit
          FROM digits GROUP BY entity_id)
    LEFT JOIN digits USING (entity_id, digit)
)
SELECT entity_id, line_count, round(avg(abs(gap)), 6) AS mean_deviation,
       round(sum(line_count * gap * gap / log10(1 + 1 / digit)), 2) AS chi_square,
       arg_max(digit, gap) AS most_excess_digit
FROM gaps
GROUP BY entity_id, line_count

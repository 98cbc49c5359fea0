WITH covered AS (
    SELECT DISTINCT entity_id,
           unnest(generate_series(date_from, date_to, INTERVAL 1 DAY))::DATE AS day
    FROM posted_statements
)
SELECT entity_id, day + 1 AS gap_from,
       lead(day) OVER (PARTITION BY entity_id ORDER BY day) - 1 AS gap_to,
       (gap_to - day)::INTEGER AS day_count
FROM covered
QUALIFY day_count > 0

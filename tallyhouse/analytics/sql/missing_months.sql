WITH months AS (
    SELECT DISTINCT entity_id, try_strptime(period, '%Y%m') AS month
    FROM posted_statements JOIN entities USING (entity_id)
    WHERE is_period(period)
),
expected AS (
    SELECT entity_id,
           unnest(generate_series(min(month), (SELECT max(month) FROM months), INTERVAL 1 MONTH))
               AS month
    FROM months GROUP BY entity_id
),
missing AS (
    SELECT *, month - to_months((row_number() OVER (PARTITION BY entity_id ORDER BY month))::INTEGER)
                  AS run
    FROM expected ANTI JOIN months USING (entity_id, month)
)
SELECT entity_id, strftime(min(month), '%Y%m') AS first_missing,
       strftime(max(month), '%Y%m') AS last_missing, count(*)::INTEGER AS month_count,
       max(month) = (SELECT max(month) FROM months) AS is_ongoing
FROM missing
GROUP BY entity_id, run

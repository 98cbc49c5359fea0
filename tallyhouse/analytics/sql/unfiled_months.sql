WITH named AS (
    SELECT e.entity_id, h.period, batch_id, fault
    FROM ${operators.keyed_headers} h
    JOIN ${operators.verdicts} v USING (batch_id)
    JOIN entities e ON fold(e.entity_id) = h.entity_id
    QUALIFY row_number() OVER (PARTITION BY e.entity_id, h.period
                               ORDER BY fault IS NOT NULL, batch_id DESC) = 1
),
stored AS (
    SELECT entity_id, period, count(*) AS statements
    FROM posted_statements SEMI JOIN entities USING (entity_id)
    GROUP BY ALL
)
SELECT entity_id, period,
       CASE WHEN batch_id IS NOT NULL AND fault IS NULL THEN 'to_post'
            WHEN statements IS NOT NULL THEN 'to_file'
            ELSE 'blocked' END AS state,
       batch_id, fault, coalesce(statements, 0) AS stored_statements
FROM (SELECT * FROM named FULL JOIN stored USING (entity_id, period))
ANTI JOIN sent_filings USING (entity_id, period)
WHERE is_period(period)

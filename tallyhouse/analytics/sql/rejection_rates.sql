WITH judged AS (
    SELECT user_name, strftime(received_at, '%Y%m') AS received_month, fault,
           (SELECT count(*) FROM raw_lines l WHERE l.batch_id = b.batch_id) AS lines,
           count(fault) OVER (PARTITION BY user_name, received_month, fault) AS alike
    FROM batches b JOIN ${operators.verdicts} USING (batch_id)
)
SELECT user_name, received_month, count(*) AS batch_count, count(fault) AS rejected_count,
       count(fault) / count(*) AS rejected_share,
       first(fault ORDER BY alike DESC, fault) AS commonest_fault,
       coalesce(sum(lines) FILTER (fault IS NOT NULL), 0)::BIGINT AS rejected_lines
FROM judged
GROUP BY user_name, received_month

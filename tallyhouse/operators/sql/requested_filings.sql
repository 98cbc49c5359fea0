-- The distinct requested months of known entities.
SELECT DISTINCT e.entity_id, r.period
FROM report_requests r
JOIN entities e ON fold(e.entity_id) = fold(r.entity_id)
WHERE is_period(r.period)

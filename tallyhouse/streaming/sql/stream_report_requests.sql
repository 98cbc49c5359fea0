WITH requests AS (
    SELECT DISTINCT request_id, requested_at, fold(entity_id) AS entity_id, period
    FROM report_requests
    WHERE entity_id IS NOT NULL
),
gaps AS (
    SELECT *, requested_at - lag(requested_at) OVER (
                  PARTITION BY entity_id, period ORDER BY requested_at, request_id) AS gap
    FROM requests
)
SELECT entity_id, period, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at, count(*) AS request_count,
       max(request_id) AS last_request_id
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
                    PARTITION BY entity_id, period ORDER BY requested_at, request_id) AS burst
      FROM gaps)
GROUP BY entity_id, period, burst

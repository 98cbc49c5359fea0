SELECT request_id, r.report_type, period, max(from_period) AS from_period,
       arg_max(handler_name, v.from_period) AS handler_name, count(v.from_period) = 0 AS rejected
FROM (SELECT DISTINCT request_id, coalesce(fold(report_type), 'BANK') AS report_type, period
      FROM report_requests) r
LEFT JOIN report_versions v ON fold(v.report_type) = r.report_type AND v.from_period <= r.period
GROUP BY request_id, r.report_type, period

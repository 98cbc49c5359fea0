SELECT request_id, handler_name, status, result_kind,
       CASE WHEN result_kind = 'headers' THEN coalesce(headers, 0)
            WHEN status = 'done' THEN coalesce(details, 0) END AS row_count
FROM ${plans.judged_requests}
LEFT JOIN (SELECT src AS entity_id, period, count(*) AS headers
           FROM ${operators.header_view} GROUP BY ALL) USING (entity_id, period)
LEFT JOIN (SELECT entity_id, period, count(*) AS details
           FROM ${operators.listed_lines} GROUP BY ALL) USING (entity_id, period)

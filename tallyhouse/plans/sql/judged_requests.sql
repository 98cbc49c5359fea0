-- Each request's handler, status and kind of result.
WITH statuses AS (
    SELECT request_id, handler_name, e.entity_id, v.period, output_kind,
           CASE WHEN rejected THEN 'no_version'
                WHEN v.report_type <> 'BANK'
                    OR v.from_period < (SELECT max(n.from_period) FROM report_versions n
                                        WHERE fold(n.report_type) = 'BANK') THEN 'echoed'
                WHEN NOT is_period(v.period) THEN 'bad_period'
                WHEN e.entity_id IS NULL THEN 'unknown_entity'
                ELSE 'done' END AS status
    FROM ${operators.resolve_versions} v
    JOIN (SELECT DISTINCT * FROM report_requests) r USING (request_id)
    LEFT JOIN entities e ON fold(e.entity_id) = fold(r.entity_id)
)
SELECT *,
       CASE WHEN status <> 'done' THEN NULL
            WHEN fold(output_kind) = 'HEADERS' THEN 'headers'
            WHEN fold(output_kind) = 'DETAILS' THEN 'details'
            ELSE 'xml' END AS result_kind
FROM statuses

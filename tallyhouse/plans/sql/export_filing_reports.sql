-- Leaves out result_path.
WITH reports AS (
    SELECT 'headers' AS result_kind, src AS entity_id, period, count(*) AS row_count,
           count(DISTINCT bank_no) AS numbers, count(DISTINCT iban_no) AS accounts, NULL AS total
    FROM ${operators.header_view}
    GROUP BY src, period
    UNION ALL
    SELECT 'details', entity_id, period, count(*), count(DISTINCT wb_no),
           count(DISTINCT klient_iban), sum(value::DECIMAL(29, 2))
    FROM ${operators.detail_view}
    GROUP BY entity_id, period
)
SELECT request_id, result_kind, entity_id, period, coalesce(row_count, 0) AS row_count,
       (row_count IS NOT NULL)::BIGINT AS filing_count, coalesce(numbers, 0) AS number_count,
       coalesce(accounts, 0) AS account_count,
       if(result_kind = 'details', coalesce(total, 0), NULL)::DECIMAL(29, 2) AS value_total
FROM ${plans.judged_requests}
LEFT JOIN reports USING (result_kind, entity_id, period)
WHERE result_kind IN ('headers', 'details')

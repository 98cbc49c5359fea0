WITH contents AS (
    SELECT batch_id, list(content ORDER BY content) AS all_rows,
           count(*) FILTER (is_header) AS header_count, count(*) FILTER (NOT is_header) AS line_count
    FROM (SELECT batch_id, true AS is_header, list_value(*COLUMNS(* EXCLUDE batch_id)) AS content
          FROM raw_headers
          UNION ALL
          SELECT batch_id, false, list_value(*COLUMNS(* EXCLUDE batch_id)) FROM raw_lines)
    GROUP BY batch_id
)
SELECT batch_id, min(batch_id) OVER (PARTITION BY all_rows) AS first_batch_id,
       header_count, line_count
FROM contents
QUALIFY first_batch_id < batch_id

SELECT batch_id, bad IS NULL AS staged,
       if(bad IS NULL, coalesce(headers, 0), 0) AS header_rows,
       if(bad IS NULL, coalesce(lines, 0), 0) AS line_rows,
       coalesce(bad, 0) AS bad_records
FROM batches b
LEFT JOIN (SELECT batch_id, count(*) AS bad FROM ${sources.quarantine_file_records} GROUP BY ALL)
    USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) FILTER (file_kind = 'header') AS headers,
                  count(*) FILTER (file_kind = 'line') AS lines
           FROM ${sources.file_records} GROUP BY ALL) USING (batch_id)
WHERE NOT b.staged

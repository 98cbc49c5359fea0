SELECT batch_id, received_at,
       (SELECT count(*) FROM raw_lines l WHERE l.batch_id = b.batch_id) AS line_count
FROM batches b
WHERE staged AND batch_id NOT IN (SELECT batch_id FROM raw_headers)

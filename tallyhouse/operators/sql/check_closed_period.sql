SELECT batch_id, period, strftime(received_at, '%Y%m') AS current_period, count(*) AS header_count
FROM ${operators.keyed_headers} JOIN batches USING (batch_id)
WHERE staged AND period >= strftime(received_at, '%Y%m')
GROUP BY ALL

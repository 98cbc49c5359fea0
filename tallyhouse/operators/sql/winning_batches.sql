-- The last sound staged batch of each month.
SELECT entity_id, period, max(batch_id) AS batch_id
FROM ${operators.verdicts}
WHERE fault IS NULL
GROUP BY ALL

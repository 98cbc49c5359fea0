-- Each staged batch's lowest fault, and the month that its headers name.
SELECT batch_id, fault, entity_id, period
FROM batches
LEFT JOIN (SELECT batch_id, min(fault) AS fault FROM ${operators.violations} GROUP BY ALL)
    USING (batch_id)
LEFT JOIN (SELECT batch_id, max(entity_id) AS entity_id, max(period) AS period
           FROM ${operators.keyed_headers} GROUP BY ALL) USING (batch_id)
WHERE staged

SELECT batch_id, entity_id, is_known
FROM (SELECT DISTINCT batch_id, entity_id,
             entity_id IN (SELECT fold(e.entity_id) FROM entities e) AS is_known
      FROM ${operators.keyed_headers})
QUALIFY NOT first(is_known) OVER (PARTITION BY batch_id ORDER BY entity_id DESC)

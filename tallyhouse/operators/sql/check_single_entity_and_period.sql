SELECT batch_id, column_name, found_value, count(*) AS header_count
FROM (SELECT batch_id, 'entity_id' AS column_name, fold(entity_id) AS found_value FROM raw_headers
      UNION ALL SELECT batch_id, 'period', fold(period) FROM raw_headers)
GROUP BY batch_id, column_name, found_value
QUALIFY count(*) OVER (PARTITION BY batch_id, column_name) > 1

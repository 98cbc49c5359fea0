SELECT batch_id, side, code, count(*) AS line_count
FROM (SELECT batch_id, 'sender' AS side, fold(sender_code) AS code FROM raw_lines
      UNION ALL SELECT batch_id, 'receiver', fold(receiver_code) FROM raw_lines)
WHERE code NOT IN (SELECT fold(a.code) FROM accounts a)
GROUP BY ALL

-- Each entity's greatest opening balance and the sum of all its lines.
SELECT entity_id, opening, coalesce(spent, 0) AS spent
FROM (SELECT entity_id, max(opening) AS opening FROM balances GROUP BY ALL)
FULL JOIN (SELECT entity_id, sum(amount) AS spent FROM ${operators.ledger} GROUP BY ALL)
    USING (entity_id)

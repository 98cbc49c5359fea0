WITH lines AS (
    SELECT batch_id, entity_id, period, statement_no, bare_tax_id(party) AS party
    FROM (SELECT *, fold(counterparty_tax_id) AS party FROM ${operators.keyed_lines})
),
clients AS (
    SELECT batch_id, entity_id, period, statement_no, list(bare_tax_id(party)) AS parties
    FROM (SELECT *, fold(tax_id) AS party FROM ${operators.keyed_headers})
    GROUP BY ALL
)
SELECT batch_id, entity_id, period, statement_no, party AS counterparty_tax_id,
       count(*) AS line_count
FROM lines JOIN clients USING (batch_id, entity_id, period, statement_no)
WHERE party <> '' AND NOT list_contains(parties, party)
GROUP BY ALL

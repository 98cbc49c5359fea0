-- The register by folded name and tax id.
SELECT fold(client_name) AS name_key, fold(tax_id) AS tax_key,
       max(client_id) AS client_id, count(*) AS matches
FROM client_register
GROUP BY ALL

-- Leaves out the new ids.
SELECT min(h.client_name) AS client_name, a.tax_id, a.address
FROM raw_headers h
JOIN ${operators.add_client_address} a ON fold(a.tax_id) = fold(h.tax_id)
ANTI JOIN client_register c
    ON fold(c.tax_id) = fold(h.tax_id) AND fold(c.client_name) = fold(h.client_name)
GROUP BY fold(h.client_name), a.tax_id, a.address

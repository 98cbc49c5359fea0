-- Leaves out the places of the secrets.
SELECT doc_id,
       len([it FOR it IN regexp_extract_all(
           text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
       ) IF length(it) >= 6]) AS n_assign,
       len([it FOR it IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(it) >= 20]) AS n_access,
       len([it FOR it IN regexp_extract_all(text, '[0-9a-f]+') IF length(it) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)

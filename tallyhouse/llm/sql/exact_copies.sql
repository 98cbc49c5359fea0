SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       row_number() OVER (equals ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM ${llm.lowered_documents}
WINDOW equals AS (PARTITION BY text)

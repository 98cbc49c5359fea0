-- Leaves out the targets and what is drawn to meet them.
SELECT doc_id, size, sum(size) OVER (PARTITION BY source) AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
      FROM documents)

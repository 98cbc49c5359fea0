-- Staged headers with their key folded.
SELECT * REPLACE (fold(entity_id) AS entity_id,
                  fold(period) AS period,
                  fold(statement_no) AS statement_no),
       raw_headers.statement_no AS spelled_no
FROM raw_headers

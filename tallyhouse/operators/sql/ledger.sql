-- Posted lines with their statement.
SELECT * FROM posted_lines JOIN posted_statements USING (statement_id)

-- The lines of the waiting files that have a header.
WITH raw_headers AS MATERIALIZED ${sources.read_header_files},
raw_lines AS MATERIALIZED ${sources.read_line_files}
SELECT * FROM ${operators.matching_lines}

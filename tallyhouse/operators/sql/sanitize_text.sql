SELECT line_id, report_text(description) AS clean_text, clean_text <> description AS changed
FROM posted_lines

-- The greatest sending account on any line.
SELECT max(account_no) FROM posted_lines JOIN accounts ON code = sender_code

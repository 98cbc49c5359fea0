SELECT statement_id,
       strftime(date_from, '%Y-%m-%d') AS date_from,
       strftime(date_to, '%Y-%m-%d') AS date_to,
       strftime(issued_on, '%Y-%m-%d') AS issued_on
FROM posted_statements

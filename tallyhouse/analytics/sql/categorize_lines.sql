-- Leaves out the prediction.
SELECT line_id,
       CASE WHEN booked_category IS NULL THEN 'unlabelled'
            WHEN operation_date < DATE '2024-01-01' THEN 'train'
            ELSE 'test' END AS data_role
FROM posted_lines

-- The value of each distinct staged date text; null if it is unreadable.
WITH texts AS (
    SELECT unnest([date_from, date_to, issued_on]) AS text FROM raw_headers
    UNION
    SELECT operation_date FROM raw_lines
),
dotted AS (SELECT text, translate(rtrim(left(text, 10), ' '), '-/', '..') AS t FROM texts),
parts AS (
    SELECT text,
           CASE WHEN regexp_full_match(t, '[1-3][0-9]{7}') THEN [t[1:4], t[5:6], t[7:8]]
                WHEN regexp_full_match(t, '[1-3][0-9]{3}\.[0-9]{2}\.[0-9]{1,2}')
                    THEN string_split(t, '.')
                WHEN regexp_full_match(t, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                    THEN list_reverse(string_split(t, '.')) END AS ymd
    FROM dotted
)
SELECT text,
       CASE WHEN ymd[1] >= '1753' THEN try_cast(array_to_string(ymd, '-') AS DATE) END AS value
FROM parts

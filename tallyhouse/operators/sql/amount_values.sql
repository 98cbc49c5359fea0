-- The value of each distinct staged amount text; null if it is unreadable.
WITH spaceless AS (SELECT DISTINCT amount AS text, replace(amount, ' ', '') AS s FROM raw_lines),
plain AS (
    SELECT text,
           replace(CASE WHEN s LIKE '%,%.%' THEN replace(s, ',', '')
                        WHEN s LIKE '%.%,%' THEN replace(s, '.', '')
                        ELSE s END, ',', '.') AS s
    FROM spaceless
)
SELECT text,
       CASE WHEN regexp_full_match(s, '[+-]?[0-9]*\.?[0-9]*') AND regexp_matches(s, '[0-9]')
            THEN try_cast(s AS DECIMAL(19, 4)) END AS value
FROM plain

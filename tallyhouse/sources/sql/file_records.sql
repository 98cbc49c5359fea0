-- Every record of the waiting files after the names, decoded, with its fields and their widths.
WITH files AS (
    SELECT batch_id, 'header' AS file_kind, header_file AS content,
           [10, 6, 5, 10, 10, 10, 100, 20, 20, 20, 20] AS widths
    FROM main.batches WHERE NOT staged
    UNION ALL
    SELECT batch_id, 'line', line_file, [10, 10, 6, 5, 10, 10, 20, 100, 20, 20, 100, 20]
    FROM main.batches WHERE NOT staged
),
-- The code points of bytes 128 to 255 in code page 1250; 65533 marks an undefined byte.
code_page(upper_half) AS (
    VALUES ([
        8364, 65533, 8218, 65533, 8222, 8230, 8224, 8225, 65533, 8240, 352, 8249, 346, 356, 381,
        377, 65533, 8216, 8217, 8220, 8221, 8226, 8211, 8212, 65533, 8482, 353, 8250, 347, 357,
        382, 378, 160, 711, 728, 321, 164, 260, 166, 167, 168, 169, 350, 171, 172, 173, 174,
        379, 176, 177, 731, 322, 180, 181, 182, 183, 184, 261, 351, 187, 317, 733, 318, 380,
        340, 193, 194, 258, 196, 313, 262, 199, 268, 201, 280, 203, 282, 205, 206, 270, 272,
        323, 327, 211, 212, 336, 214, 215, 344, 366, 218, 368, 220, 221, 354, 223, 341, 225,
        226, 259, 228, 314, 263, 231, 269, 233, 281, 235, 283, 237, 238, 271, 273, 324, 328,
        243, 244, 337, 246, 247, 345, 367, 250, 369, 252, 253, 355, 729
    ])
),
texts AS (
    SELECT batch_id, file_kind, widths,
           array_to_string([chr(if(b < 128, b, upper_half[b - 127]))
                            FOR b IN [('0x' || h)::INTEGER
                                      FOR h IN regexp_extract_all(hex(content), '..')]], '') AS text
    FROM (SELECT *, (SELECT upper_half FROM code_page) AS upper_half FROM files)
),
records AS (
    SELECT batch_id, file_kind, widths, unnest(parts) AS text,
           generate_subscripts(parts, 1) - 1 AS record_no
    FROM (SELECT *, string_split(regexp_replace(text, '\r\n$', ''), chr(13) || chr(10)) AS parts
          FROM texts)
),
split AS (
    SELECT *,
           list_append(pieces[:len(widths) - 1],
                       array_to_string(pieces[len(widths):], chr(9))) AS fields
    FROM (SELECT *, string_split(text, chr(9)) AS pieces FROM records WHERE record_no > 0)
)
SELECT batch_id, file_kind, record_no, length(text) AS byte_count, fields,
       [i FOR i IN generate_series(1, len(widths)) IF length(fields[i]) > widths[i]][1] AS wide,
       CASE WHEN contains(text, chr(65533)) THEN 'bad_byte'
            WHEN regexp_matches(text, '[\x00-\x08\x0B\x0C\x0E-\x1F]') THEN 'control_character'
            WHEN len(pieces) < len(widths) THEN 'too_few_fields'
            WHEN wide IS NOT NULL THEN 'too_wide' END AS reason
FROM split

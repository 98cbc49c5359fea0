-- Leaves out the labels and the score that rest on more than the core phrases.
WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ${llm.lowered_documents}
),
phrases (phrase, label) AS (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
           ('cc by nc ', 'cc-by-nc')
),
runs AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                     lead(word, 3) OVER text, '') AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts
LEFT JOIN (FROM runs JOIN phrases ON starts_with(run, phrase)) USING (doc_id)
GROUP BY doc_id, len(words)

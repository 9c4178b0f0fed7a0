-- The columns of the license scan that concern its three base phrases.
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, place - 1 AS place,
           CASE WHEN words[place : place + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                WHEN words[place : place + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                WHEN words[place : place + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM (
        SELECT *, unnest([place FOR word, place IN words IF word IN ('under', 'apache', 'cc')]) AS place
        FROM texts
    )
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL

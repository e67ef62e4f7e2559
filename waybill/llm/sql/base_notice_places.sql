-- The columns of the licence report that depend on the base notices alone.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), runs AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM words
), places AS (
    SELECT doc_id, place, CASE
        WHEN run = 'under the mit license ' THEN 'mit'
        WHEN run = 'apache license version 2 ' THEN 'apache-2'
        WHEN starts_with(run, 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM runs
), found AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)

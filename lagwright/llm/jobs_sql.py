"""DuckDB reference queries for the parts of the corpus jobs that plain SQL can express."""

BASE_LICENSE_PHRASES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), phrases(phrase, label) AS (
    VALUES
        (['under', 'the', 'mit', 'license'], 'mit'),
        (['apache', 'license', 'version', '2'], 'apache-2'),
        (['cc', 'by', 'nc'], 'cc-by-nc')
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), found AS (
    SELECT doc_id, place, label
    FROM numbered JOIN phrases ON word = phrase[1] JOIN split USING (doc_id)
    WHERE words[place + 1 : place + len(phrase)] = phrase
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""

WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER next_twenty AS passage
    FROM words
    WINDOW next_twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
    QUALIFY place + 19 <= n_words
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)

WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM document_words
), windowed AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
        AS passage
    FROM placed
), marked AS (
    SELECT doc_id, word, place, place + 49 <= size AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windowed
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM marked
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id

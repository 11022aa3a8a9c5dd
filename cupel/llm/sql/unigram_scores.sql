WITH spelled AS (
    SELECT doc_id, unnest(list_append(words, '')) AS word FROM document_words
), tokens AS (
    SELECT doc_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token FROM spelled
), counts AS (
    -- DuckDB has no CRC-32, so the ids to learn from are given as a table.
    SELECT token, count(*) AS uses FROM tokens SEMI JOIN training_ids USING (doc_id) GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 0.5::DOUBLE) / (train_tokens + 0.5::DOUBLE * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens

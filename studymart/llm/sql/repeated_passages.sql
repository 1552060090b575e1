WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT *, count(*) OVER next_words AS run_length, string_agg(word, ' ') OVER next_words AS run
    FROM placed
    WINDOW next_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, run_length = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS seen_before FROM runs
), marked AS (
    SELECT *, bool_or(seen_before) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id

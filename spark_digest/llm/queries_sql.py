"""DuckDB reference implementations of the queries expressible in SQL, used as test oracles."""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(13, len(words)) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item,
           unnest(range(first_word, first_word + width)) AS word
    FROM runs JOIN windows USING (run)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, count(DISTINCT item) AS hit_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(hit_items, 0) AS n_items, sha256(coalesce(item_list, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

"""DuckDB reference SQL for the queries in :mod:`spark_digest.queries.text`."""

from spark_digest.queries.steps_sql import (
    WITH_ARTICLES,
    WITH_CORPUS,
    cleaned,
    clean_whitespace_sql,
)

CLEANED_ARTICLES = (
    f"SELECT doc_id, {clean_whitespace_sql('text')} AS text FROM articles"
)

PLAIN_PAGES = f"SELECT page_id, {cleaned('html')} AS text FROM pages"

SENTENCES = f"{WITH_ARTICLES} SELECT * EXCLUDE (scope) FROM sentences"

TOKENS = f"{WITH_ARTICLES} SELECT * EXCLUDE (scope) FROM tokens"

WORDS = f"{WITH_ARTICLES} SELECT * EXCLUDE (scope) FROM words"

CONTENT_WORDS = f"{WITH_ARTICLES} SELECT * EXCLUDE (scope) FROM content_words"

LEMMAS = f"{WITH_ARTICLES} SELECT * EXCLUDE (scope) FROM lemmas"

LEMMA_ARRAYS = f"""{WITH_CORPUS}
    SELECT doc_id AS line_id,
        coalesce(list(lemma ORDER BY sentence_id, pos) FILTER (lemma IS NOT NULL), []) AS lemmas
    FROM (SELECT doc_id FROM texts) LEFT JOIN lemmas USING (doc_id)
    GROUP BY doc_id
"""

ANNOTATED_SENTENCES = f"""{WITH_ARTICLES}
    SELECT doc_id, sentence_id, sentence, string_split(sentence, ' ') AS tokens,
        coalesce(w.words, []) AS words,
        coalesce(l.content_words, []) AS content_words,
        coalesce(l.lemmas, []) AS lemmas
    FROM sentences
    LEFT JOIN (
        SELECT doc_id, sentence_id, list(word ORDER BY pos) AS words FROM words GROUP BY ALL
    ) w USING (doc_id, sentence_id)
    LEFT JOIN (
        SELECT doc_id, sentence_id, list(word ORDER BY pos) AS content_words,
            list(lemma ORDER BY pos) AS lemmas
        FROM lemmas
        GROUP BY ALL
    ) l USING (doc_id, sentence_id)
"""

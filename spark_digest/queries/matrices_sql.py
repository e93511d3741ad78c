"""DuckDB reference SQL for the queries in :mod:`spark_digest.queries.matrices`."""

from spark_digest.queries.steps_sql import WITH_ARTICLES

COUNT_VECTORS = f"""{WITH_ARTICLES}
    SELECT v.doc_id, variant, (SELECT count(*) FROM model)::INTEGER AS size,
        coalesce(list(vocab_id ORDER BY lemma_id) FILTER (tf > 0), []) AS indices,
        coalesce(list(if(variant = 'binary', 1, tf) ORDER BY lemma_id) FILTER (tf > 0), [])
            AS counts
    FROM (SELECT doc_id, unnest(['count', 'min_tf_2', 'binary']) AS variant FROM texts) v
    LEFT JOIN weights w ON w.doc_id = v.doc_id AND tf >= if(variant = 'min_tf_2', 2, 1)
    GROUP BY v.doc_id, variant
"""

LEMMA_WEIGHTS = (
    f"{WITH_ARTICLES} SELECT doc_id, lemma, vocab_id, lemma_id, tf, tfidf FROM weights"
)

KNOWN_OCCURRENCES = (
    f"{WITH_ARTICLES} SELECT doc_id, sentence_id, pos, lemma, vocab_id FROM known"
)

CONCORDANCE = f"""{WITH_ARTICLES}
    SELECT doc_id, sentence_id, pos, lemma, vocab_id, sentence
    FROM known JOIN sentences USING (doc_id, sentence_id)
"""

MATRIX_CELLS = f"""{WITH_ARTICLES}
    SELECT doc_id, sentence_id, lemma, dense_id, vocab_id, lemma_id, tfidf FROM cells
"""

SENTENCE_NUMBERS = f"{WITH_ARTICLES} SELECT doc_id, sentence_id, dense_id FROM scores"

LEMMA_SPREAD = f"""{WITH_ARTICLES}
    SELECT doc_id, sentence_id, lemma, tfidf,
        count(*) OVER (PARTITION BY doc_id, lemma) AS sentence_count,
        tfidf / sentence_count AS tfidf_per_sentence
    FROM cells
"""

RANKED_LEMMAS = f"""{WITH_ARTICLES}
    SELECT doc_id, lemma, lemma_id, tfidf, sentence_count,
        tfidf / sentence_count AS tfidf_per_sentence, rank
    FROM ranked_lemmas
    JOIN (SELECT doc_id, lemma, count(*) AS sentence_count FROM cells GROUP BY ALL)
        USING (doc_id, lemma)
"""

SENTENCE_LENGTHS = f"{WITH_ARTICLES} SELECT doc_id, sentence_id, n_lemmas FROM scores"

SCORABLE_SENTENCES = f"""{WITH_ARTICLES}
    SELECT doc_id, sentence_id, dense_id, n_lemmas, sentence
    FROM scores JOIN sentences USING (doc_id, sentence_id)
"""

MATRIX_ROWS = f"""{WITH_ARTICLES}
    SELECT doc_id, lemma_id, lemma, n::INTEGER AS size,
        list(dense_id ORDER BY dense_id) AS indices, list(tfidf) AS weights
    FROM cells JOIN sizes USING (doc_id)
    GROUP BY doc_id, lemma_id, lemma, n
"""

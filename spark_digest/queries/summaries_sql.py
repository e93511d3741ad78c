"""DuckDB reference SQL for the queries in :mod:`spark_digest.queries.summaries`."""

from spark_digest.queries.steps_sql import (
    DOCUMENTS,
    NO_DICTIONARY,
    PAGES,
    SAVED_MODELS,
    TRAINING_LINES,
    LATEST_CHANGES,
    WITH_ARTICLES,
    kept_count,
    preprocessing_ctes,
    saved_model,
    scoring_ctes,
    trained_model,
    utc_day,
)

SUMMARIES = f"{WITH_ARTICLES} SELECT * FROM summaries"

POSITIONAL_SUMMARIES = f"{WITH_ARTICLES} SELECT * FROM summaries_positional"

_DERIVED_DICTIONARY = f"""{preprocessing_ctes(TRAINING_LINES, NO_DICTIONARY)},
    seen AS (SELECT DISTINCT word FROM content_words),
    endings(attempt, ending) AS (VALUES (1, 'ing'), (2, 'ed'), (3, 'es'), (4, 's'))
    SELECT w.word AS form, arg_min(stem.word, attempt) AS lemma
    FROM seen w
    JOIN endings ON ends_with(w.word, ending)
    JOIN seen stem ON stem.word = left(w.word, -length(ending)) AND length(stem.word) >= 3
    GROUP BY w.word
"""
_DERIVED_MODEL = trained_model(preprocessing_ctes(TRAINING_LINES, _DERIVED_DICTIONARY))

BOOTSTRAPPED_SUMMARIES = f"""{scoring_ctes(preprocessing_ctes(dictionary=_DERIVED_DICTIONARY), _DERIVED_MODEL)}
    SELECT * FROM summaries JOIN keyword_lists USING (doc_id)
"""

_DOCUMENTS = preprocessing_ctes(DOCUMENTS, NO_DICTIONARY)

SELF_TRAINED_SUMMARIES = (
    f"{scoring_ctes(_DOCUMENTS, trained_model(_DOCUMENTS))} SELECT * FROM summaries"
)

PAGE_SUMMARIES = f"""{scoring_ctes(preprocessing_ctes(PAGES, NO_DICTIONARY), trained_model(_DOCUMENTS))}
    SELECT doc_id AS page_id, n_sentences, n_kept, summary, keywords
    FROM summaries JOIN keyword_lists USING (doc_id)
"""

_BY_LANGUAGE = preprocessing_ctes(
    "SELECT doc_id, coalesce('lang:' || lang, 'none') AS scope, text FROM documents",
    NO_DICTIONARY,
    word_characters=r"\p{L}\p{M}\p{Nd}_",
)

SUMMARIES_BY_LANGUAGE = f"""{scoring_ctes(_BY_LANGUAGE, trained_model(_BY_LANGUAGE))}
    SELECT doc_id, lang, n_sentences, n_kept, summary FROM summaries JOIN documents USING (doc_id)
"""

SECTION_DIGESTS = f"""{WITH_ARTICLES},
    firsts AS (
        SELECT section, {utc_day("published_at")} AS day, doc_id, sentence_id, sentence
        FROM sentences JOIN articles USING (doc_id)
        WHERE section IS NOT NULL AND published_at IS NOT NULL
        QUALIFY row_number()
            OVER (PARTITION BY section, day, sentence ORDER BY doc_id, sentence_id) = 1
    ),
    group_cells AS (
        SELECT DISTINCT doc_id, sentence_id, lemma,
            idf * count(*) OVER (PARTITION BY section, day, lemma) AS weight
        FROM firsts JOIN known USING (doc_id, sentence_id)
    ),
    group_scores AS (
        SELECT *,
            coalesce(penalized / nullif(max(penalized) OVER (PARTITION BY section, day), 0), 0)
                AS score
        FROM firsts
        JOIN (
            SELECT doc_id, sentence_id, sqrt(sum(weight * weight)) / count(*) AS penalized
            FROM group_cells
            GROUP BY ALL
        ) USING (doc_id, sentence_id)
    )
    SELECT section, day,
        (row_number() OVER (
            PARTITION BY section, day ORDER BY round(score, 9) DESC, doc_id, sentence_id
        ))::INTEGER AS rank,
        doc_id, sentence_id, sentence, score
    FROM group_scores
    QUALIFY rank <= 5
"""

SUMMARY_COVERAGE = f"""{WITH_ARTICLES},
    shares AS (
        SELECT doc_id, sum(length(sentence)) FILTER (kept) / sum(length(sentence)) AS char_share
        FROM sentences LEFT JOIN ranked USING (doc_id, sentence_id)
        GROUP BY doc_id
    ),
    summary_weights AS (
        SELECT doc_id, lemma, sum(idf) AS weight
        FROM known JOIN ranked USING (doc_id, sentence_id)
        WHERE kept
        GROUP BY ALL
    ),
    recalls AS (
        SELECT doc_id, count(weight) / count(*) AS keyword_recall
        FROM keywords LEFT JOIN summary_weights USING (doc_id, lemma)
        GROUP BY doc_id
    ),
    cosines AS (
        SELECT doc_id,
            sum(tfidf * weight) / nullif(sqrt(sum(tfidf * tfidf) * sum(weight * weight)), 0)
                AS cosine
        FROM weights LEFT JOIN summary_weights USING (doc_id, lemma)
        GROUP BY doc_id
    )
    SELECT doc_id, n_kept, char_share, keyword_recall, cosine
    FROM sizes JOIN shares USING (doc_id) JOIN recalls USING (doc_id) JOIN cosines USING (doc_id)
"""

ARTICLE_AUDIT = f"""{WITH_ARTICLES}
    SELECT doc_id, coalesce(counted, 0) AS n_all, coalesce(n, 0) AS n_scorable,
        CASE
            WHEN text IS NULL THEN 'unreadable'
            WHEN counted IS NULL THEN 'empty'
            WHEN doc_id NOT IN (SELECT doc_id FROM lemmas) THEN 'no_lemmas'
            WHEN n IS NULL THEN 'unknown_lemmas'
            WHEN n_kept = 0 THEN 'too_short'
            WHEN doc_id NOT IN (SELECT doc_id FROM weights WHERE tfidf > 0) THEN 'zero_weights'
            ELSE 'ok'
        END AS status
    FROM texts
    LEFT JOIN (SELECT doc_id, count(*) AS counted FROM sentences GROUP BY doc_id) USING (doc_id)
    LEFT JOIN sizes USING (doc_id)
"""

_REQUESTS = """
    SELECT DISTINCT request_id, doc_id, coalesce(model, 'base') AS name,
        coalesce(reduction_ratio, 0.666667::DOUBLE) AS ratio
    FROM summary_requests
"""

_REQUESTED_TEXTS = f"""
    SELECT doc_id || ':' || name AS doc_id, name AS scope, text
    FROM articles JOIN (SELECT DISTINCT doc_id, name FROM ({_REQUESTS})) USING (doc_id)
"""

ANSWERED_REQUESTS = f"""{scoring_ctes(preprocessing_ctes(_REQUESTED_TEXTS), SAVED_MODELS)},
    checked AS (
        SELECT *,
            CASE
                WHEN isnan(ratio) OR ratio < 0 OR ratio > 1 THEN 'bad_ratio'
                WHEN name NOT IN (SELECT t.model FROM model_terms t) THEN 'unknown_model'
                WHEN doc_id IN (SELECT doc_id FROM articles) THEN 'ok'
                ELSE 'unknown_document'
            END AS status
        FROM ({_REQUESTS})
    ),
    candidates AS (
        SELECT request_id, sentence_id, sentence, rank <= {kept_count("n", "ratio")} AS wanted
        FROM (SELECT * FROM checked WHERE status = 'ok') c
        LEFT JOIN (SELECT * FROM ranked JOIN sentences USING (doc_id, sentence_id)) r
            ON r.doc_id = c.doc_id || ':' || name
    ),
    answers AS (
        SELECT request_id, count(sentence_id) AS n_sentences, count(*) FILTER (wanted) AS n_kept,
            coalesce(string_agg(sentence, chr(10) ORDER BY sentence_id) FILTER (wanted), '')
                AS summary
        FROM candidates
        GROUP BY request_id
    )
    SELECT request_id, doc_id, status, n_sentences, n_kept, summary
    FROM checked LEFT JOIN answers USING (request_id)
"""

_CURRENT_TEXTS = f"""
    SELECT doc_id, '' AS scope, if(change_id IS NULL, a.text, w.text) AS text, change_id
    FROM articles a FULL JOIN ({LATEST_CHANGES}) w USING (doc_id)
    WHERE action IS DISTINCT FROM 'delete'
"""

CURRENT_SUMMARIES = f"""{scoring_ctes(preprocessing_ctes(_CURRENT_TEXTS))}
    SELECT doc_id, change_id, n_sentences, n_kept, summary FROM summaries JOIN texts USING (doc_id)
"""

_SELECTIONS = """
    SELECT *, coalesce(ids, []) AS kept_ids
    FROM summaries
    LEFT JOIN (SELECT doc_id, list(sentence_id) AS ids FROM ranked WHERE kept GROUP BY doc_id)
        USING (doc_id)
"""

SUMMARY_CHANGES = f"""
    SELECT doc_id, n.n_sentences, n.n_kept, n.summary,
        len(list_filter(n.kept_ids, lambda id: NOT list_contains(o.kept_ids, id))) AS n_added,
        len(list_filter(o.kept_ids, lambda id: NOT list_contains(n.kept_ids, id))) AS n_removed,
        n.summary <> o.summary AS changed
    FROM ({WITH_ARTICLES} {_SELECTIONS}) o
    JOIN ({scoring_ctes(preprocessing_ctes(), saved_model("next"))} {_SELECTIONS}) n USING (doc_id)
"""

EXPORTED_SENTENCES = f"""{WITH_ARTICLES}
    SELECT unnest(['parquet', 'json', 'text']) AS format, doc_id, sentence_id, sentence
    FROM ranked JOIN sentences USING (doc_id, sentence_id)
    WHERE kept
"""

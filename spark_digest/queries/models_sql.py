"""DuckDB reference SQL for the exact queries in :mod:`spark_digest.queries.models`."""

from spark_digest.queries.steps_sql import (
    BASE_MODEL,
    CORPUS_MODEL,
    TRAINING_LINES,
    WITH_ARTICLES,
    WITH_CORPUS,
    kept_count,
    preprocessing_ctes,
    rank,
    scoring_ctes,
    trained_model,
    utc_day,
    utc_week,
)

COMPACT_VOCABULARY = f"""{WITH_CORPUS}
    SELECT lemma, (row_number() OVER (ORDER BY term_count DESC, lemma) - 1)::INTEGER AS vocab_id,
        term_count, doc_freq
    FROM counts
    WHERE doc_freq >= 3 AND 20 * doc_freq <= n
    QUALIFY vocab_id < 5000
"""

ARTICLE_MODEL = f"SELECT * EXCLUDE (scope) FROM ({trained_model(preprocessing_ctes())})"

ARTICLE_MODEL_WITHOUT_RARE_WEIGHTS = f"""
    SELECT * REPLACE (CASE WHEN doc_freq >= 2 THEN idf ELSE 0 END AS idf) FROM ({ARTICLE_MODEL})
"""

_ARTICLE_LINES = r"""
    SELECT doc_id || ':' || line_no AS doc_id, '' AS scope, line AS text
    FROM (
        SELECT doc_id, unnest(range(len(lines))) AS line_no, unnest(lines) AS line
        FROM (SELECT doc_id, regexp_split_to_array(text, '\r\n|\n|\r') AS lines FROM articles)
    )
    WHERE line <> ''
"""

ARTICLE_LINE_MODEL = f"SELECT * EXCLUDE (scope) FROM ({trained_model(preprocessing_ctes(_ARTICLE_LINES))})"

CORPUS_VOCABULARY = f"SELECT vocab_id, lemma, idf FROM ({CORPUS_MODEL})"

_CUMULATIVE_LINES_BY_WEEK = f"""
    SELECT doc_id, week AS scope, text
    FROM ({TRAINING_LINES})
    JOIN (SELECT DISTINCT {utc_week("loaded_at")} AS week FROM ({TRAINING_LINES}))
        ON {utc_week("loaded_at")} <= week
"""

WEEKLY_MODELS = f"""
    SELECT scope AS week, * EXCLUDE (scope)
    FROM ({trained_model(preprocessing_ctes(_CUMULATIVE_LINES_BY_WEEK))})
"""

MODEL_VALIDITY = """
    WITH terms AS (
        SELECT *, coalesce(isfinite(idf) AND idf >= 0, false) AS good,
            count(*) OVER (PARTITION BY model, vocab_no) AS holders
        FROM model_terms
    )
    SELECT model, count(*) AS n_terms, count(*) FILTER (NOT good) AS n_bad_idf,
        min(idf) FILTER (good) AS min_idf,
        max(idf) FILTER (good) AS max_idf,
        greatest(max(vocab_no)::BIGINT + 1, 0) - count(DISTINCT vocab_no) FILTER (vocab_no >= 0)
            AS n_missing,
        count(DISTINCT vocab_no) FILTER (holders > 1) AS n_repeated,
        bool_and(good) AND list(vocab_no::BIGINT ORDER BY vocab_no) = range(count(*)) AS valid
    FROM terms
    GROUP BY model
"""

MODEL_DRIFT = f"""
    WITH saved AS ({BASE_MODEL}), fresh AS ({CORPUS_MODEL})
    SELECT lemma,
        CASE WHEN o.idf IS NULL THEN 'added' WHEN n.idf IS NULL THEN 'removed' ELSE 'both' END
            AS status,
        o.vocab_id AS old_vocab_id, n.vocab_id AS new_vocab_id,
        o.idf AS old_idf, n.idf AS new_idf, n.idf - o.idf AS idf_change
    FROM saved o FULL JOIN fresh n USING (lemma)
"""

UNKNOWN_LEMMAS = f"""{WITH_ARTICLES}
    SELECT lemma, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_articles,
        count(DISTINCT outlet) AS n_outlets, min({utc_day("published_at")}) AS first_day,
        coalesce(max(doc_freq), 0) AS corpus_doc_freq
    FROM lemmas
    JOIN (SELECT doc_id, outlet, published_at FROM articles) USING (doc_id)
    LEFT JOIN ({WITH_CORPUS} SELECT lemma, doc_freq FROM counts) USING (lemma)
    WHERE lemma NOT IN (SELECT lemma FROM model)
    GROUP BY lemma
"""

VOCABULARY_SIZE_EFFECTS = f"""{scoring_ctes(preprocessing_ctes(), CORPUS_MODEL)},
    caps AS (SELECT unnest([1024, 4096, 16384, 65536, 262144]) AS vocab_size),
    capped_scores AS (
        SELECT vocab_size, doc_id, sentence_id, count(*) AS n_lemmas,
            sqrt(sum(tfidf * tfidf)) AS raw
        FROM cells JOIN caps ON vocab_id < vocab_size
        GROUP BY ALL
    ),
    capped_choices AS (
        SELECT *, {rank("raw / n_lemmas", "vocab_size, doc_id")}
            <= {kept_count("count(*) OVER (PARTITION BY vocab_size, doc_id)")} AS kept
        FROM capped_scores
    ),
    selections AS (
        SELECT vocab_size, doc_id, count(sentence_id) AS n,
            coalesce(list(sentence_id ORDER BY sentence_id) FILTER (kept), []) AS ids
        FROM (SELECT doc_id, unnest((SELECT list(vocab_size) FROM caps)) AS vocab_size FROM texts)
        LEFT JOIN capped_choices USING (vocab_size, doc_id)
        GROUP BY vocab_size, doc_id
    ),
    effects AS (
        SELECT s.vocab_size, sum(s.n) AS n_sentences, sum(len(s.ids)) AS n_kept,
            count(*) FILTER (s.ids <> largest.ids) AS n_changed
        FROM selections s
        JOIN selections largest ON largest.doc_id = s.doc_id AND largest.vocab_size = 262144
        GROUP BY s.vocab_size
    )
    SELECT vocab_size,
        (SELECT count(*) FROM model WHERE vocab_id < vocab_size) AS n_lemmas,
        (SELECT count(*) FROM known WHERE vocab_id < vocab_size)
            / (SELECT nullif(count(*), 0) FROM lemmas) AS coverage,
        coalesce(n_sentences, 0)::BIGINT AS n_sentences,
        coalesce(n_kept, 0)::BIGINT AS n_kept,
        coalesce(n_changed, 0) AS n_changed
    FROM caps LEFT JOIN effects USING (vocab_size)
"""

CORPUS_PROFILE = f"""{WITH_CORPUS},
    facts AS (
        SELECT doc_id, 'line' AS kind, NULL AS lemma FROM texts
        UNION ALL SELECT doc_id, 'sentence', NULL FROM sentences
        UNION ALL SELECT doc_id, 'token', NULL FROM tokens
        UNION ALL SELECT doc_id, 'lemma', lemma FROM lemmas
    )
    SELECT grouping(genre) = 1 AS is_total, genre, count(DISTINCT path) AS n_files,
        count(*) FILTER (kind = 'line') AS n_lines,
        count(*) FILTER (kind = 'sentence') AS n_sentences,
        count(*) FILTER (kind = 'token') AS n_tokens,
        count(lemma) AS n_occurrences,
        count(DISTINCT lemma) AS n_lemmas,
        count(DISTINCT doc_id) - count(DISTINCT doc_id) FILTER (kind = 'lemma') AS n_bare_lines
    FROM facts JOIN (SELECT doc_id, genre, path FROM texts) USING (doc_id)
    GROUP BY ROLLUP (genre)
"""

IDF_BY_GENRE = f"""{WITH_CORPUS}
    SELECT genre, lemma, count(DISTINCT doc_id) AS doc_freq,
        ln((n_lines + 1) / (count(DISTINCT doc_id) + 1)) AS idf, corpus_idf
    FROM lemmas
    JOIN (SELECT doc_id, genre, count(*) OVER (PARTITION BY genre) AS n_lines FROM texts)
        USING (doc_id)
    JOIN (SELECT lemma, idf AS corpus_idf FROM trained) USING (lemma)
    GROUP BY genre, lemma, n_lines, corpus_idf
"""

PROPOSED_LEMMA_FORMS = f"""{WITH_CORPUS},
    word_counts AS (SELECT word, count(*) AS uses FROM content_words GROUP BY word),
    endings(attempt, ending) AS (VALUES (1, 'ing'), (2, 'ed'), (3, 'es'), (4, 's'))
    SELECT w.word AS form, stem.word AS lemma, w.uses AS form_count, stem.uses AS lemma_count
    FROM word_counts w
    JOIN endings ON ends_with(w.word, ending)
    JOIN word_counts stem ON stem.word = left(w.word, -length(ending)) AND length(stem.word) >= 3
    WHERE w.word NOT IN (SELECT f.form FROM lemma_forms f WHERE f.lemma IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY w.word ORDER BY attempt) = 1
"""

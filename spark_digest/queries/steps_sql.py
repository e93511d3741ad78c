"""DuckDB SQL for each summarization stage, used by the ``*_sql`` modules to build their queries.

This reference implementation favors simplicity over scalability, and deliberately shares no code
with the Spark implementation it is compared against.
"""

ARTICLES = "SELECT doc_id, '' AS scope, text FROM articles"
DOCUMENTS = "SELECT doc_id, '' AS scope, text FROM documents"
PAGES = "SELECT page_id AS doc_id, '' AS scope, html AS text FROM pages"
TRAINING_LINES = """
    SELECT line_id AS doc_id, '' AS scope, text, path, genre, loaded_at
    FROM corpus_lines
    WHERE NOT contains(path, '/') AND lower(path) LIKE '%.txt' AND text <> ''
"""

DICTIONARY = "SELECT form, min(lemma) AS lemma FROM lemma_forms GROUP BY form"
NO_DICTIONARY = "SELECT NULL::VARCHAR AS form, NULL::VARCHAR AS lemma"

SAVED_MODELS = """
    SELECT model AS scope, lemma, vocab_no AS vocab_id, idf
    FROM model_terms
    WHERE isfinite(idf) AND idf >= 0
"""

VALID_CHANGES = """
    SELECT DISTINCT *
    FROM article_changes
    WHERE doc_id IS NOT NULL AND changed_at IS NOT NULL AND action IN ('put', 'delete')
"""

LATEST_CHANGES = f"""
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_changes
    FROM ({VALID_CHANGES})
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
"""


def saved_model(name: str) -> str:
    """Return a query for the vocabulary of the named saved model."""
    return f"SELECT * REPLACE ('' AS scope) FROM ({SAVED_MODELS}) m WHERE m.scope = '{name}'"


BASE_MODEL = saved_model("base")


def utc_day(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_week(timestamp: str) -> str:
    """Return a SQL expression for the Monday of a timestamp's UTC week."""
    return f"date_trunc('week', {utc_day(timestamp)})::DATE"


def clean_whitespace_sql(text: str) -> str:
    """Return a SQL expression that collapses and trims whitespace."""
    return rf"trim(regexp_replace({text}, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')"


def cleaned(text: str) -> str:
    """Return a SQL expression that strips markup tags and normalizes whitespace."""
    return clean_whitespace_sql(f"regexp_replace({text}, '<[^>]*>', ' ', 'g')")


def kept_count(n_sentences: str, ratio: str = "0.666667") -> str:
    """Return a SQL expression for the number of sentences in a summary."""
    return f"floor({n_sentences} * (1::DOUBLE - {ratio}::DOUBLE) + 0.5)::BIGINT"


def rank(penalized_score: str, partition_by: str = "doc_id") -> str:
    """Return a window expression that ranks sentences by penalized score."""
    order_by = f"round({penalized_score}, 9) DESC, round(raw, 9), sentence_id"
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INTEGER"


def preprocessing_ctes(
    texts_sql: str = ARTICLES,
    dictionary: str = DICTIONARY,
    word_characters: str = "A-Za-z0-9_",
) -> str:
    """Build a WITH clause that turns ``doc_id``, ``scope`` and ``text`` rows into ``lemmas``.

    Cleaned text has no tabs or newlines, so they are safe sentinels for abbreviations and sentence
    boundaries.
    """
    return rf"""
    WITH texts AS ({texts_sql}),
    cleaned AS (SELECT doc_id, scope, {cleaned("text")} AS text FROM texts),
    protected AS (
        SELECT doc_id, scope, regexp_replace(
            text,
            '(^|[ ("])((?:Mr|Mrs|Ms|Dr|Prof|Sr|Jr|vs)\.|(?:[A-Za-z]\.){{2,}})',
            '\1\2' || chr(9),
            'g'
        ) AS text
        FROM cleaned
        WHERE text <> ''
    ),
    cut AS (
        SELECT doc_id, scope, string_split(
            replace(regexp_replace(text, '([.!?;]["'')\]]*) ', '\1' || chr(10), 'g'), chr(9), ''),
            chr(10)
        ) AS parts
        FROM protected
    ),
    sentences AS (
        SELECT doc_id, scope, unnest(range(len(parts)))::INTEGER AS sentence_id,
            unnest(parts) AS sentence
        FROM cut
    ),
    tokens AS (
        SELECT doc_id, scope, sentence_id, unnest(range(len(parts)))::INTEGER AS pos,
            unnest(parts) AS token
        FROM (SELECT *, string_split(sentence, ' ') AS parts FROM sentences)
    ),
    words AS (
        SELECT *, lower(regexp_replace(token, '[^{word_characters}]', '', 'g')) AS word
        FROM tokens
        WHERE word <> ''
    ),
    content_words AS (
        SELECT * FROM words WHERE word NOT IN (SELECT lower(s.word) FROM stop_words s)
    ),
    lemmas AS (
        SELECT w.*, coalesce(d.lemma, w.word) AS lemma
        FROM content_words w LEFT JOIN ({dictionary}) d ON d.form = w.word
    )"""


def training_ctes(preprocessing_sql: str) -> str:
    """Extend :func:`preprocessing_ctes` with per-scope lemma ``counts`` and ``trained`` models."""
    return f"""{preprocessing_sql},
    counts AS (
        SELECT scope, lemma, count(*) AS term_count, count(DISTINCT doc_id) AS doc_freq, n
        FROM lemmas JOIN (SELECT scope, count(*) AS n FROM texts GROUP BY scope) USING (scope)
        GROUP BY scope, lemma, n
    ),
    trained AS (
        SELECT scope, lemma,
            (row_number() OVER (PARTITION BY scope ORDER BY term_count DESC, lemma) - 1)::INTEGER
                AS vocab_id,
            term_count, doc_freq, ln((n + 1) / (doc_freq + 1)) AS idf
        FROM counts
        QUALIFY vocab_id < 262144
    )"""


def trained_model(preprocessing_sql: str) -> str:
    """Return a query for the terms of a model trained on the preprocessed texts."""
    return f"{training_ctes(preprocessing_sql)} SELECT * FROM trained"


def scoring_ctes(preprocessing_sql: str, model_sql: str = BASE_MODEL) -> str:
    """Extend :func:`preprocessing_ctes` with the CTEs from ``weights`` through ``summaries``."""
    return f"""{preprocessing_sql},
    model AS ({model_sql}),
    known AS (SELECT * FROM lemmas JOIN model USING (scope, lemma)),
    weights AS (
        SELECT doc_id, lemma, vocab_id, idf, count(*) AS tf, count(*) * idf AS tfidf,
            (row_number() OVER (PARTITION BY doc_id ORDER BY vocab_id, lemma) - 1)::INTEGER
                AS lemma_id
        FROM known
        GROUP BY doc_id, lemma, vocab_id, idf
    ),
    cells AS (
        SELECT *,
            (dense_rank() OVER (PARTITION BY doc_id ORDER BY sentence_id) - 1)::INTEGER AS dense_id
        FROM (SELECT DISTINCT doc_id, sentence_id, lemma FROM known)
        JOIN weights USING (doc_id, lemma)
    ),
    scores AS (
        SELECT doc_id, sentence_id, dense_id, count(*) AS n_lemmas, sqrt(sum(tfidf * tfidf)) AS raw,
            count(*) OVER (PARTITION BY doc_id) AS n,
            {kept_count("count(*) OVER (PARTITION BY doc_id)")} AS n_kept
        FROM cells
        GROUP BY doc_id, sentence_id, dense_id
    ),
    sizes AS (SELECT DISTINCT doc_id, n, n_kept FROM scores),
    ranked AS ({_ranking_sql("SELECT *, n_lemmas AS divisor FROM scores")}),
    paired AS (
        SELECT s.*, other.n_lemmas AS divisor
        FROM (
            SELECT *,
                row_number() OVER (PARTITION BY doc_id ORDER BY round(raw, 9), sentence_id) AS place
            FROM scores
        ) s
        JOIN scores other ON other.doc_id = s.doc_id AND other.dense_id = s.place - 1
    ),
    ranked_positional AS ({_ranking_sql("SELECT * FROM paired")}),
    ranked_lemmas AS (
        SELECT *,
            (row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 9) DESC, lemma))::INTEGER
                AS rank
        FROM weights
    ),
    keywords AS (
        SELECT doc_id, rank, lemma, tfidf
        FROM ranked_lemmas JOIN sizes USING (doc_id)
        WHERE rank <= n_kept
    ),
    keyword_lists AS (
        SELECT doc_id, coalesce(list(lemma ORDER BY rank) FILTER (rank > 0), []) AS keywords
        FROM texts LEFT JOIN keywords USING (doc_id)
        GROUP BY doc_id
    ),
    summaries AS ({_summaries("ranked")}),
    summaries_positional AS ({_summaries("ranked_positional")})"""


def _ranking_sql(scores_sql: str) -> str:
    return f"""
        SELECT *, rank <= n_kept AS kept
        FROM (
            SELECT *, {rank("penalized")} AS rank,
                coalesce(penalized / nullif(max(penalized) OVER (PARTITION BY doc_id), 0), 0)
                    AS score
            FROM (SELECT *, raw / divisor AS penalized FROM ({scores_sql}))
        )"""


def _summaries(ranked_cte: str) -> str:
    return f"""
        SELECT doc_id, count(sentence_id) AS n_sentences, count(*) FILTER (kept) AS n_kept,
            coalesce(string_agg(sentence, chr(10) ORDER BY sentence_id) FILTER (kept), '')
                AS summary
        FROM (SELECT doc_id FROM texts)
        LEFT JOIN (SELECT * FROM {ranked_cte} JOIN sentences USING (doc_id, sentence_id)) USING (doc_id)
        GROUP BY doc_id"""


WITH_ARTICLES = scoring_ctes(preprocessing_ctes())
WITH_CORPUS = training_ctes(preprocessing_ctes(TRAINING_LINES))
CORPUS_MODEL = trained_model(preprocessing_ctes(TRAINING_LINES))

"""DuckDB reference SQL for the exact queries in :mod:`spark_digest.queries.scores`."""

from spark_digest.queries.steps_sql import WITH_ARTICLES, utc_week

PENALIZED_SCORES = f"""{WITH_ARTICLES}
    SELECT doc_id, sentence_id, n_lemmas, raw, penalized FROM ranked
"""

RANKED_SENTENCES = f"""{WITH_ARTICLES}
    SELECT doc_id, sentence_id, n_lemmas, raw, penalized, score, rank, kept FROM ranked
"""

POSITIONALLY_RANKED_SENTENCES = f"""{WITH_ARTICLES}
    SELECT doc_id, sentence_id, n_lemmas, raw, divisor, penalized, score, rank
    FROM ranked_positional
"""

SUMMARY_SIZES = f"{WITH_ARTICLES} SELECT doc_id, n AS n_sentences, n_kept FROM sizes"

KEPT_SENTENCES = (
    f"{WITH_ARTICLES} SELECT doc_id, sentence_id, score, rank FROM ranked WHERE kept"
)

KEYWORDS = f"{WITH_ARTICLES} SELECT * FROM keywords"

KEYWORD_INDEX = f"""{WITH_ARTICLES}
    SELECT lemma, count(*) AS n_articles, count(DISTINCT outlet) AS n_outlets,
        sum(tfidf) AS tfidf_sum,
        list(doc_id ORDER BY round(tfidf, 9) DESC, doc_id)[:10] AS top_doc_ids
    FROM keywords JOIN articles USING (doc_id)
    GROUP BY lemma
"""

TRENDING_KEYWORDS = f"""{WITH_ARTICLES},
    weekly AS (
        SELECT section, {utc_week("published_at")} AS week, lemma, count(*) AS n_articles
        FROM keywords JOIN articles USING (doc_id)
        WHERE published_at IS NOT NULL
        GROUP BY ALL
    ),
    compared AS (
        SELECT w.*, coalesce(b.n_articles, 0) AS n_before
        FROM weekly w
        LEFT JOIN weekly b
            ON b.section IS NOT DISTINCT FROM w.section AND b.lemma = w.lemma
            AND b.week = w.week - 7
    )
    SELECT section, week,
        (row_number() OVER (
            PARTITION BY section, week ORDER BY n_articles - n_before DESC, n_articles DESC, lemma
        ))::INTEGER AS rank,
        lemma, n_articles, n_before
    FROM compared
    WHERE n_articles > n_before
    QUALIFY rank <= 10
"""

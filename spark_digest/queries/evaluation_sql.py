"""DuckDB reference SQL for the exact queries in :mod:`spark_digest.queries.evaluation`."""

from spark_digest.queries.steps_sql import WITH_ARTICLES, cleaned, kept_count, rank

WITH_PICKS = f"""{WITH_ARTICLES},
    picks AS (
        SELECT tool, p.doc_id, sentence_id, min(picked_at) AS first_picked
        FROM tool_picks p JOIN sentences s ON s.doc_id = p.doc_id AND sentence_id = sentence_no
        GROUP BY ALL
    ),
    consensus AS (
        SELECT doc_id, sentence_id, max(first_picked) AS agreed_at
        FROM picks
        WHERE tool IN ('tool_a', 'tool_b', 'tool_c')
        GROUP BY doc_id, sentence_id
        HAVING count(*) = 3
    )"""

_WITH_ALIGNMENT = rf"""{WITH_ARTICLES},
    newest AS (
        SELECT doc_id, tool, regexp_split_to_array(summary, '\r\n|\n|\r') AS parts
        FROM tool_summaries
        WHERE summary IS NOT NULL
        QUALIFY row_number()
            OVER (PARTITION BY doc_id, tool ORDER BY fetched_at DESC, summary_id DESC) = 1
    ),
    line_sets AS (
        SELECT doc_id, tool, place, list_distinct(regexp_extract_all(
            lower(regexp_replace({cleaned("line")}, '[^A-Za-z0-9_ ]', '', 'g')), '[^ ]+'
        )) AS a
        FROM (SELECT *, unnest(range(len(parts))) AS place, unnest(parts) AS line FROM newest)
    ),
    lines AS (
        SELECT *,
            (row_number() OVER (PARTITION BY doc_id, tool ORDER BY place) - 1)::INTEGER AS line_no
        FROM line_sets
        WHERE len(a) > 0
    ),
    similarities AS (
        SELECT doc_id, tool, line_no, sentence_id,
            len(list_intersect(a, b)) / len(list_distinct(a || b)) AS similarity
        FROM lines
        JOIN (SELECT doc_id, sentence_id, list(DISTINCT word) AS b FROM words GROUP BY ALL)
            USING (doc_id)
    ),
    matches AS (
        SELECT * FROM similarities
        WHERE similarity >= 0.5
        QUALIFY row_number()
            OVER (PARTITION BY doc_id, tool, line_no ORDER BY similarity DESC, sentence_id) = 1
    )"""


def _log_choose(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


def _p_values_sql(gold_sentences_sql: str) -> str:
    """Build SQL for the p-value of the gold/``kept`` overlap per ``family`` and document."""
    return f"""
        SELECT family, doc_id, n, n_gold, n_kept, overlap,
            least(1, sum(exp(
                {_log_choose("n_gold", "i")} + {_log_choose("n - n_gold", "n_kept - i")}
                - {_log_choose("n", "n_kept")}
            ))) AS p_value
        FROM (
            SELECT *, unnest(generate_series(overlap, least(n_gold, n_kept))) AS i
            FROM (
                SELECT family, doc_id, n, count(*) AS n_gold, n_kept,
                    count(*) FILTER (kept) AS overlap
                FROM ({gold_sentences_sql})
                GROUP BY ALL
            )
        )
        GROUP BY ALL"""


def _holm_correction_sql(tests_sql: str, family: str = "family") -> str:
    return f"""
        SELECT * EXCLUDE (step, j),
            max(step) OVER (PARTITION BY {family} ORDER BY j) AS p_adjusted,
            round(p_adjusted, 9) <= 0.05 AS rejected
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {family} ORDER BY p_value) AS j,
                least(1, (count(*) OVER (PARTITION BY {family}) - j + 1) * p_value) AS step
            FROM ({tests_sql})
        )"""


CONSENSUS_SENTENCES = f"""{WITH_PICKS}
    SELECT doc_id, sentence_id, sentence FROM consensus JOIN sentences USING (doc_id, sentence_id)
"""

TOOL_AGREEMENT = f"""{WITH_PICKS},
    selections AS (SELECT doc_id, tool, list(sentence_id) AS ids FROM picks GROUP BY ALL),
    pairs AS (
        SELECT a.tool AS tool_1, b.tool AS tool_2, len(list_intersect(a.ids, b.ids)) AS in_both,
            len(list_distinct(a.ids || b.ids)) AS in_either
        FROM selections a JOIN selections b ON a.doc_id = b.doc_id AND a.tool < b.tool
    )
    SELECT tool_1, tool_2, count(*) AS n_articles, sum(in_both)::BIGINT AS n_both,
        sum(in_either)::BIGINT AS n_either, n_both / n_either AS jaccard,
        avg(in_both / in_either) AS mean_jaccard
    FROM pairs
    GROUP BY tool_1, tool_2
"""

_TESTS_BY_TOOL = _p_values_sql(
    "SELECT *, tool AS family FROM picks JOIN ranked USING (doc_id, sentence_id)"
)

OVERLAP_TESTS = (
    f"{WITH_PICKS} SELECT family AS tool, * EXCLUDE (family) FROM ({_TESTS_BY_TOOL})"
)

CORRECTED_OVERLAP_TESTS = f"""{WITH_PICKS}
    SELECT family AS tool, doc_id, p_value, p_adjusted, rejected
    FROM ({_holm_correction_sql(_TESTS_BY_TOOL, family="true")})
"""

_GOLD_SENTENCES = (
    "SELECT *, '' AS family FROM consensus JOIN ranked USING (doc_id, sentence_id)"
)

CONSENSUS_EVALUATION = f"""{WITH_PICKS}
    SELECT * EXCLUDE (family) FROM ({_holm_correction_sql(_p_values_sql(_GOLD_SENTENCES))})
"""

ALIGNED_LINES = f"""{_WITH_ALIGNMENT}
    SELECT doc_id, tool, line_no, sentence_id, similarity
    FROM lines LEFT JOIN matches USING (doc_id, tool, line_no)
"""

_MATCHED_SENTENCES = """
    SELECT *
    FROM (SELECT DISTINCT tool AS family, doc_id, sentence_id FROM matches)
    JOIN ranked USING (doc_id, sentence_id)
"""

TEXT_TOOL_EVALUATION = f"""{_WITH_ALIGNMENT}
    SELECT family AS tool, * EXCLUDE (family) FROM ({_holm_correction_sql(_p_values_sql(_MATCHED_SENTENCES))})
"""

_GOLD_BY_METHOD = """
    SELECT *
    FROM (
        SELECT 'aligned' AS family, doc_id, sentence_id, n, n_kept, kept FROM ranked
        UNION ALL SELECT 'positional', doc_id, sentence_id, n, n_kept, kept FROM ranked_positional
        UNION ALL SELECT 'lead', doc_id, sentence_id, n, n_kept, dense_id < n_kept FROM scores
    )
    JOIN consensus USING (doc_id, sentence_id)
"""

METHOD_COMPARISON = f"""{WITH_PICKS}
    SELECT family AS method, section, count(*) AS n_articles, sum(t.n_gold)::BIGINT AS n_gold,
        sum(t.n_kept)::BIGINT AS n_kept, sum(t.overlap)::BIGINT AS overlap,
        sum(t.n_gold * t.n_kept / n) AS expected_overlap,
        sum(t.overlap) / sum(t.n_gold) AS recall,
        count(*) FILTER (rejected) AS n_rejected
    FROM ({_holm_correction_sql(_p_values_sql(_GOLD_BY_METHOD))}) t JOIN articles USING (doc_id)
    GROUP BY family, section
"""

WEIGHTING_COMPARISON = f"""{WITH_PICKS},
    reweighted AS (
        SELECT weighting, doc_id, sentence_id, count(*) AS n_lemmas, sqrt(sum(w * w)) AS raw
        FROM (
            SELECT *, unnest(['tfidf', 'idf', 'log_tfidf', 'log_idf']) AS weighting,
                unnest([tfidf, idf, ln(1 + tfidf), ln(1 + idf)]) AS w
            FROM cells
        )
        GROUP BY ALL
    ),
    per_article AS (
        SELECT weighting, doc_id, count(*) AS gold, count(*) FILTER (place <= n_kept) AS hits
        FROM (SELECT *, {rank("raw / n_lemmas", "weighting, doc_id")} AS place FROM reweighted)
        JOIN consensus USING (doc_id, sentence_id)
        JOIN sizes USING (doc_id)
        GROUP BY ALL
    )
    SELECT weighting, coalesce(sum(gold), 0)::BIGINT AS n_gold,
        coalesce(sum(hits), 0)::BIGINT AS overlap, sum(hits) / sum(gold) AS recall,
        count(*) FILTER (hits > usual) AS n_better, count(*) FILTER (hits < usual) AS n_worse
    FROM (SELECT unnest(['tfidf', 'idf', 'log_tfidf', 'log_idf']) AS weighting)
    LEFT JOIN per_article USING (weighting)
    LEFT JOIN (SELECT doc_id, hits AS usual FROM per_article WHERE weighting = 'tfidf')
        USING (doc_id)
    GROUP BY weighting
"""

SETTINGS_GRID = f"""{WITH_PICKS},
    settings AS (
        SELECT exponent, unnest([0.5, 0.666667, 0.75, 0.9]::DOUBLE[]) AS reduction_ratio
        FROM (SELECT unnest([0, 0.25, 0.5, 0.75, 1]::DOUBLE[]) AS exponent)
    ),
    tried AS (
        SELECT *, {kept_count("n", "reduction_ratio")} AS size,
            {rank("raw / pow(n_lemmas, exponent)", "exponent, reduction_ratio, doc_id")} AS place
        FROM (SELECT *, unnest((SELECT list(s) FROM settings s), recursive := true) FROM scores)
    ),
    per_article AS (
        SELECT exponent, reduction_ratio, doc_id, size, count(*) AS gold,
            count(*) FILTER (place <= size) AS hits
        FROM tried JOIN consensus USING (doc_id, sentence_id)
        GROUP BY ALL
    ),
    totals AS (
        SELECT exponent, reduction_ratio, coalesce(sum(gold), 0)::BIGINT AS n_gold,
            coalesce(sum(size), 0)::BIGINT AS n_kept, coalesce(sum(hits), 0)::BIGINT AS overlap,
            coalesce(2 * sum(hits) / sum(gold + size), 0) AS f1
        FROM settings LEFT JOIN per_article USING (exponent, reduction_ratio)
        GROUP BY exponent, reduction_ratio
    )
    SELECT *, row_number() OVER (ORDER BY f1 DESC, exponent DESC, reduction_ratio DESC) = 1 AS best
    FROM totals
"""

SELECTION_BY_LENGTH = f"""{WITH_ARTICLES}
    SELECT a.n_lemmas, count(*) AS n_sentences, avg(a.score) AS mean_score,
        count(*) FILTER (a.kept) AS n_kept,
        count(*) FILTER (p.kept) AS n_kept_positional,
        count(*) FILTER (a.kept AND p.kept) AS n_kept_both
    FROM ranked a JOIN ranked_positional p USING (doc_id, sentence_id)
    GROUP BY a.n_lemmas
"""

SAMPLED_ARTICLES = f"""{WITH_ARTICLES}
    SELECT section,
        (row_number() OVER (PARTITION BY section ORDER BY sha256(path)))::INTEGER AS draw,
        count(*) OVER (PARTITION BY section) AS n_candidates,
        doc_id, text, n_sentences, n_kept, summary
    FROM articles JOIN summaries USING (doc_id)
    WHERE length(text) BETWEEN 4000 AND 6000
    QUALIFY draw <= 5
"""

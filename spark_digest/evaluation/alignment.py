"""Align an external summarizer's plain-text output with the source sentences it selected.

This is an exact similarity join on word sets with prefix and position filters (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Identical word sets are matched by
grouping. Each remaining line is compared only with sentences that share one of its rarest words,
which avoids an all-pairs comparison within the document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.functions.text import LINE_BREAK
from spark_digest.model import DEFAULT_SETTINGS, TextSettings
from spark_digest.operators.text import split_sentences
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.lookups import semi_join_documents
from spark_digest.plans.partitioning import repartition_by_document, shuffle_join

_LINE_KEY = ("doc_id", "tool", "line_no")
_SET_KEY = ("doc_id", "set_no")

# Prevents floating-point error from filtering out a pair that is exactly at the threshold.
_EPSILON = 1e-9


def align_tool_summaries(
    tool_summaries: DataFrame,
    documents: DataFrame,
    min_similarity: float = 0.5,
    settings: TextSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Match each line of a tool's latest summary to the most similar sentence in its document.

    Args:
        tool_summaries: rows of ``summary_id``, ``doc_id``, ``tool``, ``fetched_at`` and ``summary``.
        documents: the source documents.
        min_similarity: the minimum Jaccard similarity for two word sets to match.
        settings: tokenization settings for lines and documents. Stop words are not removed.

    Returns:
        One row per line containing a word, with a zero-based ``line_no`` and the ``sentence_id``
        and ``similarity`` of its match (null if unmatched). Ties go to the earliest sentence.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must lie above 0 and at most 1, not {min_similarity}"
        )
    lines = truncate_lineage(_tokenize_answer_lines(tool_summaries, settings))
    summarized_docs = semi_join_documents(documents.select("doc_id", "text"), lines)
    sentences = split_sentences(summarized_docs, settings).select(
        "doc_id", _word_set(F.col("sentence"), settings).alias("words"), "sentence_id"
    )
    word_sets = truncate_lineage(_distinct_word_sets(lines, sentences))

    exact_matches = word_sets.filter(
        F.col("in_answer") & F.col("sentence_id").isNotNull()
    ).select("doc_id", "words", "sentence_id", F.lit(1.0).alias("similarity"))
    matches = exact_matches.unionByName(_find_fuzzy_matches(word_sets, min_similarity))
    return shuffle_join(lines, matches, ["doc_id", "words"], "left").select(
        *_LINE_KEY, "sentence_id", "similarity"
    )


def _word_set(cleaned_text: Column, settings: TextSettings) -> Column:
    return F.sort_array(
        F.array_distinct(F.array_remove(settings.words(cleaned_text), ""))
    )


def get_latest_answers(tool_summaries: DataFrame) -> DataFrame:
    """Return the latest non-null ``summary`` per document and tool, breaking ties by highest ID."""
    return (
        tool_summaries.filter(F.col("summary").isNotNull())
        .groupBy("doc_id", "tool")
        .agg(F.max_by("summary", F.struct("fetched_at", "summary_id")).alias("summary"))
    )


def _tokenize_answer_lines(
    tool_summaries: DataFrame, settings: TextSettings
) -> DataFrame:
    latest = get_latest_answers(tool_summaries)
    word_sets = F.transform(
        F.split("summary", LINE_BREAK),
        lambda line: _word_set(settings.clean(line), settings),
    )
    non_empty_sets = F.filter(word_sets, lambda words: F.size(words) > 0)
    return latest.select(
        "doc_id", "tool", F.posexplode(non_empty_sets).alias("line_no", "words")
    )


def _distinct_word_sets(lines: DataFrame, sentences: DataFrame) -> DataFrame:
    """Deduplicate and number word sets per document, keeping the lowest ``sentence_id``, if any."""
    combined = sentences.unionByName(
        lines.select("doc_id", "words"), allowMissingColumns=True
    )
    return (
        repartition_by_document(combined)
        .groupBy("doc_id", "words")
        .agg(
            F.min("sentence_id").alias("sentence_id"),
            F.bool_or(F.col("sentence_id").isNull()).alias("in_answer"),
        )
        .withColumn(
            "set_no", F.row_number().over(Window.partitionBy("doc_id").orderBy("words"))
        )
    )


def _find_fuzzy_matches(word_sets: DataFrame, threshold: float) -> DataFrame:
    """Find the best sentence that meets ``threshold`` for each word set with no exact match.

    Each line is first scored against one sentence containing its rarest word. That gives a lower
    bound (``floor``) on the best similarity, which prunes most candidates in repetitive documents.
    """
    prefixes = truncate_lineage(_prefix_tokens(word_sets, threshold))
    is_line = F.col("sentence_id").isNull()
    line_prefixes = prefixes.filter(is_line).drop("sentence_id")
    sentence_prefixes = prefixes.filter(~is_line).select(
        "doc_id", "word", "sentence_id", F.struct("size", "left").alias("other")
    )

    initial_candidates = line_prefixes.groupBy(*_SET_KEY).agg(
        F.max_by("first_holder", "left").alias("sentence_id")
    )
    lower_bounds = _select_best_matches(initial_candidates, word_sets).select(
        *_SET_KEY, F.greatest("similarity", F.lit(threshold)).alias("floor")
    )

    lower_bound = F.col("floor")
    probes = shuffle_join(line_prefixes, lower_bounds, _SET_KEY).filter(
        _can_reach_similarity(lower_bound)
    )
    min_overlap = (
        lower_bound / (1 + lower_bound) * (F.col("size") + F.col("other.size"))
    )
    candidates = (
        shuffle_join(probes, sentence_prefixes, ["doc_id", "word"])
        .filter(F.least("left", "other.left") >= min_overlap - _EPSILON)
        .select(*_SET_KEY, "sentence_id")
        .distinct()
    )
    return (
        _select_best_matches(candidates, word_sets)
        .filter(F.col("similarity") >= threshold)
        .drop("set_no")
    )


def _prefix_tokens(word_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix tokens: words that could be the rarest one shared with a match.

    ``left`` counts a word and the more frequent words remaining, an upper bound on the overlap.
    Words that occur only in lines or only in sentences cannot overlap and are excluded.
    """
    sized_sets = repartition_by_document(word_sets).withColumn("size", F.size("words"))
    word_window = Window.partitionBy("doc_id", "word")
    frequency_window = Window.partitionBy(*_SET_KEY).orderBy(
        F.desc("n_sentences"), "word"
    )
    return (
        sized_sets.select(
            *_SET_KEY, "sentence_id", "size", F.explode("words").alias("word")
        )
        .withColumns(
            {
                "n_sets": F.count("*").over(word_window),
                "n_sentences": F.count("sentence_id").over(word_window),
                "first_holder": F.min("sentence_id").over(word_window),
            }
        )
        .filter(F.col("n_sentences").between(1, F.col("n_sets") - 1))
        .withColumn("left", F.row_number().over(frequency_window))
        .filter(_can_reach_similarity(F.lit(threshold)))
        .drop("n_sets", "n_sentences")
    )


def _can_reach_similarity(similarity: Column) -> Column:
    return F.col("left") >= similarity * F.col("size") - _EPSILON


def _select_best_matches(candidates: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Score candidates by Jaccard similarity and keep the best ``sentence_id`` per word set."""
    line_sets = word_sets.filter(F.col("sentence_id").isNull()).select(
        *_SET_KEY, "words"
    )
    sentence_sets = word_sets.select(
        "doc_id", "sentence_id", F.col("words").alias("other")
    )
    candidates_with_words = shuffle_join(candidates, line_sets, _SET_KEY)

    overlap = F.size(F.array_intersect("words", "other"))
    best = F.max(F.struct("similarity", (-F.col("sentence_id")).alias("earliness")))
    return (
        shuffle_join(candidates_with_words, sentence_sets, ["doc_id", "sentence_id"])
        .withColumn(
            "similarity", overlap / (F.size("words") + F.size("other") - overlap)
        )
        .groupBy(*_SET_KEY, "words")
        .agg(
            (-best.earliness).alias("sentence_id"), best.similarity.alias("similarity")
        )
    )

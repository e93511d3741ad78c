"""Exact statistics for a training corpus: size, genre distribution and inflected forms."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.functions import text
from spark_digest.functions.numeric import inverse_document_frequency, total
from spark_digest.model import Lexicon
from spark_digest.operators.counting import merge_counts, count_lemmas
from spark_digest.operators.text import document_lemmas
from spark_digest.operators.training import (
    DEFAULT_OPTIONS,
    TrainingOptions,
    model_from_counts,
    with_document_total,
)
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.partitioning import shuffle_join

# English inflectional suffixes, in priority order.
INFLECTION_SUFFIXES = ("ing", "ed", "es", "s")

_ADDITIVE_COUNTS = (
    "n_lines",
    "n_sentences",
    "n_tokens",
    "n_occurrences",
    "n_bare_lines",
)


def profile_corpus(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute size and vocabulary statistics per ``genre``, plus an overall ``is_total`` row.

    ``lines`` are documents with a ``path`` and a ``genre``. ``n_occurrences`` counts all lemmas,
    ``n_lemmas`` distinct lemmas and ``n_bare_lines`` lines with no lemmas. Counts are aggregated
    map-side, so the text is never shuffled.
    """
    by_file = _count_by_file(lines, lexicon)
    by_lemma = _count_by_lemma(lines, lexicon)
    counts = truncate_lineage(by_file.unionByName(by_lemma, allowMissingColumns=True))
    aggregations = [
        F.count_distinct("path").alias("n_files"),
        F.count_distinct("lemma").alias("n_lemmas"),
        *(total(name).alias(name) for name in _ADDITIVE_COUNTS),
    ]
    genre_stats = counts.groupBy("genre").agg(
        *aggregations, F.lit(False).alias("is_total")
    )
    overall_stats = counts.agg(*aggregations, F.lit(True).alias("is_total"))
    return genre_stats.unionByName(overall_stats, allowMissingColumns=True).select(
        "is_total",
        "genre",
        "n_files",
        "n_lines",
        "n_sentences",
        "n_tokens",
        "n_occurrences",
        "n_lemmas",
        "n_bare_lines",
    )


def _count_by_file(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count lines, sentences and tokens per genre and file."""
    cleaned = F.col("cleaned")
    sentences = lexicon.settings.sentences(F.col("text"))
    return (
        lines.withColumn("cleaned", lexicon.settings.clean(F.col("text")))
        .groupBy("genre", "path")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.array_size(sentences)).alias("n_sentences"),
            F.sum(F.when(cleaned != "", F.size(text.token_array(cleaned)))).alias(
                "n_tokens"
            ),
        )
    )


def _count_by_lemma(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count occurrences per genre and lemma. The null-lemma row counts lines with no lemmas."""
    is_line, count = F.col("is_line"), F.col("count")
    return (
        document_lemmas(lines, lexicon)
        .groupingSets(
            [["genre", "lemma"], ["genre", "doc_id"]], "genre", "lemma", "doc_id"
        )
        .agg(
            (F.grouping("lemma") == 1).alias("is_line"), F.count("word").alias("count")
        )
        .groupBy("genre", "lemma")
        .agg(
            F.sum(F.when(~is_line, count)).alias("n_occurrences"),
            F.count_if(is_line & (count == 0)).alias("n_bare_lines"),
        )
    )


def idf_by_genre(
    lines: DataFrame, lexicon: Lexicon, options: TrainingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each vocabulary lemma's ``idf`` per ``genre``, alongside its ``corpus_idf``.

    The text is scanned once: the corpus model is built by summing the per-genre counts.
    """
    grouped = lines.withColumn("group", F.struct("genre"))
    counts = truncate_lineage(count_lemmas(grouped, lexicon, by=["group"]))
    corpus_model = model_from_counts(merge_counts(counts), lexicon, options)
    genre_counts = with_document_total(counts, by=["group"])
    return corpus_model.vocabulary.join_to(genre_counts, spread_by=["group"]).select(
        "group.genre",
        "lemma",
        "doc_freq",
        inverse_document_frequency(F.col("n_documents"), F.col("doc_freq")).alias(
            "idf"
        ),
        F.col("idf").alias("corpus_idf"),
    )


def derive_lemma_forms(
    lines: DataFrame,
    lexicon: Lexicon,
    suffixes: Sequence[str] = INFLECTION_SUFFIXES,
    min_stem_length: int = 3,
) -> DataFrame:
    """Suggest entries for inflected corpus words that are missing from the dictionary.

    A word's ``lemma`` is derived by stripping the first of ``suffixes`` that leaves another
    corpus word. ``form_count`` and ``lemma_count`` are their corpus frequencies.
    """
    counts = count_lemmas(lines, replace(lexicon, lemma_forms=None)).dropna(
        subset="lemma"
    )
    words = truncate_lineage(counts.selectExpr("lemma AS word", "term_count AS count"))
    unmatched_words = words
    if lexicon.dictionary is not None:
        unmatched_words = lexicon.dictionary.join_to(words, "anti", spread_by=["word"])

    stems = F.array(*(_strip_suffix(F.col("word"), suffix) for suffix in suffixes))
    candidates = unmatched_words.select(
        F.col("word").alias("form"),
        F.col("count").alias("form_count"),
        F.posexplode(stems).alias("attempt", "lemma"),
    ).filter(F.length("lemma") >= min_stem_length)
    lemma_counts = words.select(
        F.col("word").alias("lemma"), F.col("count").alias("lemma_count")
    )
    return (
        shuffle_join(candidates, lemma_counts, ["lemma"])
        .groupBy("form", "form_count")
        .agg(F.min_by(F.struct("lemma", "lemma_count"), "attempt").alias("stem"))
        .select("form", "stem.lemma", "form_count", "stem.lemma_count")
    )


def _strip_suffix(word: Column, suffix: str) -> Column:
    return F.when(word.endswith(suffix), F.left(word, F.length(word) - len(suffix)))

"""Extractive summaries: the top-scoring sentences of each document, in original order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.model import IdfModel
from spark_digest.operators.keywords import collect_terms, top_terms_by_weight
from spark_digest.operators.matrix import sentence_lemma_weights
from spark_digest.operators.scoring import (
    DEFAULT_REDUCTION_RATIO,
    choose_sentences,
    compute_raw_scores,
)
from spark_digest.operators.text import attach_text, segment, explode_sentences
from spark_digest.plans.partitioning import DOCUMENT_KEY, shuffle_join

SUMMARY_COLUMNS = ("n_sentences", "n_kept", "summary")
SENTENCE_SEPARATOR = "\n"
KEYWORD_SEPARATOR = ", "


def assemble_summaries(
    segmented: DataFrame,
    ranked_sentences: DataFrame,
    key: Sequence[str] = DOCUMENT_KEY,
    **aggregates: Column,
) -> DataFrame:
    """Add ``n_sentences``, ``n_kept``, ``kept_ids`` and ``summary`` to segmented documents.

    ``ranked_sentences`` has one row per scorable sentence, with a ``kept`` flag. A document with
    no matching rows gets zero counts, an empty summary, and null for any extra ``aggregates``.
    """
    per_document = ranked_sentences.groupBy(*key).agg(
        F.count("*").alias("n_sentences"),
        F.sort_array(F.collect_list(F.when(F.col("kept"), F.col("sentence_id")))).alias(
            "kept_ids"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    kept_ids = F.coalesce("kept_ids", F.array())
    kept_sentences = F.transform(
        kept_ids, lambda sentence_id: F.get("sentences", sentence_id)
    )
    return shuffle_join(segmented, per_document, key, "left").withColumns(
        {
            "n_sentences": F.zeroifnull("n_sentences"),
            "n_kept": F.size(kept_ids).cast("bigint"),
            "kept_ids": kept_ids,
            "summary": F.array_join(kept_sentences, SENTENCE_SEPARATOR),
        }
    )


def digest(
    documents: DataFrame,
    model: IdfModel,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    penalty: str = "aligned",
) -> DataFrame:
    """Compute all summarization outputs, one row per document, in a single pass over the text.

    Returns the columns of :func:`summarize` plus ``n_all`` (the number of sentences, scorable or
    not), ``kept_ids``, ``keywords`` (structs of ``lemma`` and ``tfidf``, by descending weight)
    and ``scored_sentences`` (structs in sentence order). Column pruning skips the work for any
    output that is not selected.
    """
    key = model.document_key
    segmented = segment(documents, model.lexicon.settings, key)
    lemma_weights = sentence_lemma_weights(explode_sentences(segmented), model)
    scores = compute_raw_scores(lemma_weights, key, terms=collect_terms())
    score_struct = F.struct(
        "sentence_id", "n_lemmas", "raw", "penalized", "score", "rank", "kept"
    )
    summaries = assemble_summaries(
        segmented,
        choose_sentences(scores, reduction_ratio, penalty, key),
        key,
        terms=F.flatten(F.collect_list("terms")),
        scored=F.sort_array(F.collect_list(score_struct)),
    )
    return summaries.select(
        *key,
        *SUMMARY_COLUMNS,
        F.zeroifnull(F.array_size("sentences")).alias("n_all"),
        "kept_ids",
        top_terms_by_weight(F.coalesce("terms", F.array()), F.col("n_kept")).alias(
            "keywords"
        ),
        attach_text(F.coalesce("scored", F.array())).alias("scored_sentences"),
    )


def summarize(
    documents: DataFrame,
    model: IdfModel,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    penalty: str = "aligned",
) -> DataFrame:
    """Summarize every row of ``documents``, with one shuffle and no Python workers.

    Args:
        documents: a unique, non-null ``doc_id`` and a raw ``text`` per row.
        model: the IDF weights and preprocessing settings to apply.
        reduction_ratio: the fraction of scorable sentences to remove.
        penalty: ``aligned`` divides a sentence's score by its own length; for ``positional`` see
            :func:`spark_digest.operators.scoring.penalize_length_positional`.

    Returns:
        One row per document with ``n_sentences`` (the number of scorable sentences), ``n_kept``
        (the number selected) and ``summary`` (one sentence per line). Null, empty or unscorable
        text yields zero counts and an empty summary.
    """
    key = model.document_key
    segmented = segment(documents, model.lexicon.settings, key)
    scores = compute_raw_scores(
        sentence_lemma_weights(explode_sentences(segmented), model), key
    )
    ranked_sentences = choose_sentences(scores, reduction_ratio, penalty, key)
    return assemble_summaries(segmented, ranked_sentences, key).select(
        *key, *SUMMARY_COLUMNS
    )


def explode_scored_sentences(
    digests: DataFrame, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Explode each digest's ``scored_sentences`` into one row per sentence."""
    exploded = digests.select(*key, F.inline_outer("scored_sentences"))
    return exploded.filter(F.col("sentence_id").isNotNull())


def format_keywords() -> Column:
    """Format a digest's ``keywords`` as a comma-separated string."""
    return F.array_join("keywords.lemma", KEYWORD_SEPARATOR)

"""Summarize documents iteratively until they fit a length limit."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.model import IdfModel
from spark_digest.operators.matrix import sentence_lemma_weights
from spark_digest.operators.scoring import (
    DEFAULT_REDUCTION_RATIO,
    choose_sentences,
    kept_count,
    compute_raw_scores,
)
from spark_digest.operators.summaries import SENTENCE_SEPARATOR, assemble_summaries
from spark_digest.operators.text import segment, explode_sentences
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.partitioning import (
    repartition_by_document,
    estimate_input_bytes,
)


def summarize_to_length(
    documents: DataFrame,
    model: IdfModel,
    max_length: int = 600,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
) -> DataFrame:
    """Summarize each document's scorable sentences in at most ``max_length`` characters.

    Each pass recomputes lemma weights from the remaining sentences and selects the top-ranked
    sentences. A document is finished once its text fits or cannot be shortened further. Only the
    lemmas of unfinished documents enter the next pass, so the workload shrinks geometrically.

    Returns:
        One row per document with ``n_rounds`` (number of passes), ``n_kept`` (number of remaining
        sentences), the ``summary`` and a ``fits`` flag.
    """
    segmented = segment(documents, model.lexicon.settings, model.document_key)
    sentences = explode_sentences(segmented).withColumn("length", F.length("sentence"))
    scores = _score_sentences(sentence_lemma_weights(sentences, model))

    finished_dfs = []
    input_bytes = estimate_input_bytes(documents)
    for pass_index in itertools.count():
        remaining = truncate_lineage(
            _run_shortening_pass(scores, pass_index, max_length, reduction_ratio)
        )
        finished_dfs.append(remaining.filter(~F.col("too_long")))
        pending = remaining.filter("too_long")
        if pending.isEmpty():
            break
        pending_bytes = input_bytes * (1 - reduction_ratio) ** (pass_index + 1)
        scores = _score_sentences(
            _recompute_weights(repartition_by_document(pending, size=pending_bytes))
        )

    selected = repartition_by_document(
        reduce(DataFrame.union, finished_dfs), size=input_bytes
    )
    selected = selected.withColumn("kept", F.lit(True))
    return assemble_summaries(segmented, selected, n_rounds=F.max("n_rounds")).select(
        "doc_id",
        F.zeroifnull("n_rounds").alias("n_rounds"),
        "n_kept",
        "summary",
        (F.length("summary") <= max_length).alias("fits"),
    )


def _score_sentences(cells: DataFrame) -> DataFrame:
    """Compute raw sentence scores, retaining the columns needed for rescoring."""
    terms = F.collect_list(F.struct("lemma", "idf", "occurrences"))
    return compute_raw_scores(cells, length=F.first("length"), terms=terms)


def _recompute_weights(sentences: DataFrame) -> DataFrame:
    """Rebuild the matrix cells using term frequencies from the given sentences only."""
    cells = sentences.select("doc_id", "sentence_id", "length", F.inline("terms"))
    tf = F.sum("occurrences").over(Window.partitionBy("doc_id", "lemma"))
    return cells.withColumn("tfidf", tf * F.col("idf"))


def _run_shortening_pass(
    scores: DataFrame, pass_index: int, max_length: int, reduction_ratio: float
) -> DataFrame:
    """Run one summarization pass on documents over the limit, and flag those that need another."""
    flagged = _flag_too_long(
        choose_sentences(scores, reduction_ratio), max_length, reduction_ratio
    )
    remaining = flagged.filter(F.col("kept") | ~F.col("too_long")).select(
        "doc_id",
        "sentence_id",
        "length",
        "terms",
        (F.col("too_long").cast("int") + pass_index).alias("n_rounds"),
    )
    return _flag_too_long(remaining, max_length, reduction_ratio)


def _flag_too_long(
    sentences: DataFrame, max_length: int, reduction_ratio: float
) -> DataFrame:
    document_window = Window.partitionBy("doc_id")
    n_sentences = F.count("*").over(document_window)
    length = F.sum("length").over(document_window) + (n_sentences - 1) * len(
        SENTENCE_SEPARATOR
    )
    can_shrink = kept_count(n_sentences, reduction_ratio).between(1, n_sentences - 1)
    return sentences.withColumn("too_long", (length > max_length) & can_shrink)

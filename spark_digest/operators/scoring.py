"""Score, penalize, rank and select the sentences of each document.

``key`` lists the grouping columns within which sentences are ranked: the document key, plus a
variant column when several settings are evaluated in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.functions.numeric import rounded_sort_key, divide_or_zero
from spark_digest.model import IdfModel
from spark_digest.operators.matrix import document_cells
from spark_digest.plans.partitioning import DOCUMENT_KEY

# Fraction of a document's scorable sentences to exclude from its summary.
DEFAULT_REDUCTION_RATIO = 0.666667

PENALTIES = ("aligned", "positional")


def compute_raw_scores(
    cells: DataFrame, key: Sequence[str] = DOCUMENT_KEY, **aggregates: Column
) -> DataFrame:
    """Return ``n_lemmas``, ``raw`` and any extra ``aggregates`` for each scorable sentence.

    ``raw`` is the sentence's L2 norm over all latent concepts, each weighted by its singular value:
    the norm of its column in S V', given the SVD A = U S V'. U has orthonormal columns, so this
    equals the norm of its column in A, and no decomposition is needed.
    """
    return cells.groupBy(*key, "sentence_id").agg(
        F.count("*").alias("n_lemmas"),
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("raw"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def penalize_length(
    scores: DataFrame, exponent: Column | float | None = None
) -> DataFrame:
    """Add ``penalized``: ``raw / n_lemmas``, or ``raw / n_lemmas ** exponent`` if one is given."""
    divisor = F.col("n_lemmas") if exponent is None else F.pow("n_lemmas", exponent)
    return scores.withColumn("penalized", F.col("raw") / divisor)


def penalize_length_positional(
    scores: DataFrame, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Add ``divisor`` and ``penalized``, pairing scores with lengths by position.

    The i-th lowest raw score is divided by the lemma count of the i-th sentence in document order,
    which is usually a different sentence. Prefer :func:`penalize_length` unless you need to
    reproduce selections made with this rule.
    """
    sentence = F.struct(
        rounded_sort_key("raw").alias("level"),
        "sentence_id",
        F.struct(*(column for column in scores.columns if column not in key)).alias(
            "fields"
        ),
    )
    sorted_arrays = scores.groupBy(*key).agg(
        F.sort_array(F.collect_list(sentence)).fields.alias("fields"),
        F.sort_array(
            F.collect_list(F.struct("sentence_id", "n_lemmas"))
        ).n_lemmas.alias("divisor"),
    )
    return (
        sorted_arrays.select(*key, F.inline(F.arrays_zip("fields", "divisor")))
        .select(*key, "fields.*", "divisor")
        .withColumn("penalized", F.col("raw") / F.col("divisor"))
    )


def rank_sentences(
    scores: DataFrame, key: Sequence[str] = DOCUMENT_KEY, decimals: int = 9
) -> DataFrame:
    """Add ``score``, ``rank`` and the document's ``n_sentences`` to penalized scores.

    ``score`` is ``penalized`` normalized by the document's maximum, or 0 if the maximum is 0.
    Rank 1 is the highest score. Ties after rounding to ``decimals`` places are broken by lower
    raw score, then by earlier sentence.
    """
    rank_window = Window.partitionBy(*key).orderBy(
        rounded_sort_key("penalized", decimals).desc(),
        rounded_sort_key("raw", decimals),
        "sentence_id",
    )
    document_window = Window.partitionBy(*key)
    return scores.withColumn("rank", F.row_number().over(rank_window)).withColumns(
        {
            "score": divide_or_zero(
                F.col("penalized"), F.max("penalized").over(document_window)
            ),
            "n_sentences": F.count("*").over(document_window),
        }
    )


def kept_count(n_sentences: Column, reduction_ratio: Column | float) -> Column:
    """Return the number of sentences to select. There is no minimum: one sentence can yield 0."""
    if not isinstance(reduction_ratio, Column) and not 0 <= reduction_ratio <= 1:
        raise ValueError(
            f"reduction_ratio must lie between 0 and 1, not {reduction_ratio}"
        )
    return F.floor(n_sentences * (1.0 - reduction_ratio) + 0.5)


def summary_size(
    scores: DataFrame, reduction_ratio: float = DEFAULT_REDUCTION_RATIO
) -> DataFrame:
    """Aggregate per-sentence rows into ``n_sentences`` and ``n_kept`` per scorable document."""
    sentence_counts = scores.groupBy("doc_id").agg(F.count("*").alias("n_sentences"))
    return sentence_counts.withColumn(
        "n_kept", kept_count(F.col("n_sentences"), reduction_ratio)
    )


def mark_kept(
    ranked: DataFrame, reduction_ratio: Column | float = DEFAULT_REDUCTION_RATIO
) -> DataFrame:
    """Add the document's ``n_kept`` and a ``kept`` flag for sentences selected for the summary."""
    n_kept = kept_count(F.col("n_sentences"), reduction_ratio)
    return ranked.withColumns({"n_kept": n_kept, "kept": F.col("rank") <= n_kept})


def select_sentences(
    ranked: DataFrame, reduction_ratio: float = DEFAULT_REDUCTION_RATIO
) -> DataFrame:
    """Filter ranked sentences to those selected for the summaries."""
    return mark_kept(ranked, reduction_ratio).filter("kept").select(*ranked.columns)


def choose_sentences(
    scores: DataFrame,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    penalty: str = "aligned",
    key: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Apply ``penalty`` (see :data:`PENALTIES`), rank the sentences and flag the selected ones."""
    if penalty == "aligned":
        penalized = penalize_length(scores)
    elif penalty == "positional":
        penalized = penalize_length_positional(scores, key)
    else:
        raise ValueError(f"penalty must be one of {PENALTIES}, not {penalty!r}")
    return mark_kept(rank_sentences(penalized, key), reduction_ratio)


def score_documents(
    documents: DataFrame,
    model: IdfModel,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    penalty: str = "aligned",
) -> DataFrame:
    """Score raw documents, returning one ranked row per scorable sentence, without its text."""
    scores = compute_raw_scores(document_cells(documents, model), model.document_key)
    return choose_sentences(scores, reduction_ratio, penalty, model.document_key)

"""Fit a vocabulary and IDF weights from the counts of :mod:`spark_digest.operators.counting`."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.functions.numeric import inverse_document_frequency
from spark_digest.functions.text import LINE_BREAK
from spark_digest.model import IdfModel, Lexicon
from spark_digest.operators.counting import count_lemmas
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.lookups import with_group_value
from spark_digest.plans.ordering import top_rows

DEFAULT_VOCAB_SIZE = 262_144


@dataclass(frozen=True)
class TrainingOptions:
    """Options for vocabulary selection and IDF weighting.

    Attributes:
        vocab_size: how many of the most frequent lemmas to keep.
        min_df: keep only lemmas found in at least this many documents.
        max_df: keep only lemmas found in at most this many documents, if set.
        min_doc_freq: lemmas found in fewer documents stay in the vocabulary with an IDF of 0.

    ``min_df`` and ``max_df`` values below 1 are fractions of the total document count.
    """

    vocab_size: int = DEFAULT_VOCAB_SIZE
    min_df: float = 1
    max_df: float | None = None
    min_doc_freq: int = 0

    def __post_init__(self) -> None:
        if self.vocab_size < 1:
            raise ValueError(f"vocab_size must be positive, not {self.vocab_size}")
        if min(self.min_df, self.max_df or 0, self.min_doc_freq) < 0:
            raise ValueError("Bounds on document frequency must not be negative")


DEFAULT_OPTIONS = TrainingOptions()


def lines_as_documents(documents: DataFrame) -> DataFrame:
    """Turn each non-empty line of ``text`` into a document, to fit line-level weights."""
    lines = documents.select(
        "*", F.posexplode(F.split("text", LINE_BREAK)).alias("_no", "_line")
    )
    return (
        lines.filter(F.col("_line") != "")
        .withColumns({"doc_id": F.struct("doc_id", "_no"), "text": F.col("_line")})
        .drop("_no", "_line")
    )


def with_document_total(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the lemma rows of materialized ``counts``, each with its group's ``n_documents``."""
    is_total = F.col("lemma").isNull()
    totals = counts.filter(is_total).select(*by, F.col("doc_freq").alias("n_documents"))
    return with_group_value(counts.filter(~is_total), totals, by, spread_by=["lemma"])


def fit_vocabulary(
    counts: DataFrame,
    options: TrainingOptions = DEFAULT_OPTIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the most frequent lemmas, breaking ties by lemma, and assign a 0-based ``vocab_id``.

    ``counts`` is read more than once and should be stored or checkpointed. A count threshold
    filters out the long tail of rare lemmas before sorting.
    """
    eligible = with_document_total(counts, by).filter(
        _compare_doc_freq(options.min_df) >= 0
    )
    if options.max_df is not None:
        eligible = eligible.filter(_compare_doc_freq(options.max_df) <= 0)
    thresholds = _compute_count_threshold(eligible, options.vocab_size, by)
    candidates = with_group_value(eligible, thresholds, by, spread_by=["lemma"]).filter(
        F.col("term_count") >= F.col("threshold")
    )
    top_lemmas = top_rows(
        candidates, [F.desc("term_count"), "lemma"], options.vocab_size, by
    )
    vocab_id = (F.col("rank") - 1).alias("vocab_id")
    return top_lemmas.select(
        *by, "lemma", vocab_id, "term_count", "doc_freq", "n_documents"
    )


def _compare_doc_freq(bound: float) -> Column:
    """Return a value with the sign of ``doc_freq - bound``, exact even for a fractional bound."""
    if bound >= 1:
        return F.col("doc_freq") - bound
    fraction = Fraction(bound).limit_denominator(10**12)
    doc_freq, n_documents = (
        F.col(c).cast("decimal(20)") for c in ("doc_freq", "n_documents")
    )
    return doc_freq * fraction.denominator - n_documents * fraction.numerator


def _compute_count_threshold(
    counts: DataFrame, vocab_size: int, by: Sequence[str]
) -> DataFrame:
    """Compute each group's ``threshold``: the lowest term count that fits in its vocabulary.

    Uses the histogram of term counts, which has fewer than sqrt(2 T) rows for T words.
    """
    count_desc_window = Window.partitionBy(*by).orderBy(F.desc("term_count"))
    return (
        counts.groupBy(*by, "term_count")
        .count()
        .withColumn(
            "more_frequent", F.sum("count").over(count_desc_window) - F.col("count")
        )
        .filter(F.col("more_frequent") < vocab_size)
        .groupBy(*by)
        .agg(F.min("term_count").alias("threshold"))
    )


def fit_idf(vocabulary: DataFrame, min_doc_freq: int = 0) -> DataFrame:
    """Add ``idf = ln((N + 1) / (doc_freq + 1))`` to a vocabulary, or 0 below ``min_doc_freq``."""
    idf = inverse_document_frequency(F.col("n_documents"), F.col("doc_freq"))
    weight = F.when(F.col("doc_freq") >= min_doc_freq, idf).otherwise(0.0)
    return vocabulary.withColumn("idf", weight).drop("n_documents")


def fit_terms(
    counts: DataFrame,
    options: TrainingOptions = DEFAULT_OPTIONS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Fit an IDF-weighted vocabulary from stored or checkpointed counts."""
    return fit_idf(fit_vocabulary(counts, options, scope), options.min_doc_freq)


def model_from_counts(
    counts: DataFrame,
    lexicon: Lexicon,
    options: TrainingOptions = DEFAULT_OPTIONS,
    scope: Sequence[str] = (),
) -> IdfModel:
    """Eagerly fit a model and checkpoint its terms and counts to shared storage."""
    counts = truncate_lineage(counts)
    return IdfModel(
        truncate_lineage(fit_terms(counts, options, scope)),
        lexicon,
        tuple(scope),
        counts,
    )


def fit_model(
    documents: DataFrame,
    lexicon: Lexicon,
    options: TrainingOptions = DEFAULT_OPTIONS,
    scope: Sequence[str] = (),
) -> IdfModel:
    """Train on raw text in one scan. Every row counts as a document, even one without a lemma.

    With ``scope``, each value of those columns gets its own vocabulary and weights. Wrap a column
    in ``struct`` to also fit a model for its null values.
    """
    return model_from_counts(
        count_lemmas(documents, lexicon, scope), lexicon, options, scope
    )


def vocabulary_report(model: IdfModel) -> DataFrame:
    """Return the model's vocabulary with IDs and IDF weights, most frequent lemma first."""
    sort_columns = [*model.scope, "vocab_id", "lemma"]
    return model.terms.select(*sort_columns, "idf").orderBy(*sort_columns)

"""Test whether summaries overlap with a *gold* selection more than expected by chance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.evaluation.consensus import SENTENCE_KEY
from spark_digest.functions.probability import hypergeometric_tail
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.lookups import Lookup, fits_in_broadcast
from spark_digest.plans.ordering import with_running_max, with_running_sum
from spark_digest.plans.partitioning import shuffle_join

DEFAULT_ALPHA = 0.05

# P-values are bucketed on a log2 scale, with this many buckets per power of two. Doubles cover
# about 1,075 powers of two below 1, which bounds the number of buckets.
_BUCKETS_PER_DOUBLING = 256
_LOG2_OF_ZERO = -1100.0

# Adjusted p-values are compared with alpha to nine decimal places.
_COMPARISON_TOLERANCE = 5e-10


def count_overlaps(
    selections: DataFrame, gold: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the overlap between ranked, flagged sentences and distinct gold keys, per document.

    Only scorable gold sentences count, and only documents that have one get a row. ``n`` counts
    the scorable sentences, ``n_gold`` and ``n_kept`` the two selections, and ``overlap`` the
    sentences in both. ``by`` lists additional grouping columns from either DataFrame.
    """
    return aggregate_overlaps(shuffle_join(selections, gold, SENTENCE_KEY), by)


def aggregate_overlaps(gold_sentences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the :func:`count_overlaps` counts from flagged sentences already filtered to gold."""
    return gold_sentences.groupBy(*by, "doc_id").agg(
        F.max("n_sentences").alias("n"),
        F.count("*").alias("n_gold"),
        F.max("n_kept").alias("n_kept"),
        F.count_if("kept").alias("overlap"),
    )


def overlap_significance(overlaps: DataFrame) -> DataFrame:
    """Add the ``p_value`` of a one-sided hypergeometric (Fisher) test to the overlap counts."""
    counts = (F.col(name) for name in ("n", "n_gold", "n_kept", "overlap"))
    return overlaps.withColumn("p_value", hypergeometric_tail(*counts))


def holm_bonferroni(
    test_results: DataFrame, alpha: float = DEFAULT_ALPHA, family: Sequence[str] = ()
) -> DataFrame:
    """Add ``p_adjusted`` and ``rejected`` to test results using Holm's step-down correction.

    The i-th smallest of a family's m values of ``p_value`` becomes the largest
    ``min(1, (m - j + 1) * p_j)`` for j up to i. Rejecting where that is at most ``alpha`` controls
    the family-wise error rate at ``alpha``.

    The correction needs a global ordering per family. To avoid sending a whole family to one task,
    rows are first aggregated by p-value. If the distinct p-values are still too many to broadcast,
    they are processed in range buckets.
    """
    join_key = F.struct(*family, "p_value").alias("level")
    test_results = truncate_lineage(test_results)
    p_counts = test_results.dropna(subset="p_value").groupBy(*family, "p_value").count()
    can_broadcast = fits_in_broadcast(p_counts)
    adjusted = (
        _adjust_with_window(p_counts, family)
        if can_broadcast
        else _adjust_with_buckets(p_counts, family)
    )

    lookup = Lookup(adjusted.select(join_key, "p_adjusted"), ["level"], can_broadcast)
    rejected = F.col("p_adjusted") < alpha + _COMPARISON_TOLERANCE
    return lookup.join_to(test_results.select("*", join_key), "left").select(
        *test_results.columns, "p_adjusted", rejected.alias("rejected")
    )


def _holm_scaled_p_value() -> Column:
    return F.least(F.lit(1.0), F.col("not_smaller") * F.col("p_value"))


def _adjust_with_window(p_counts: DataFrame, family: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*family)
    running_count = F.sum("count").over(window.orderBy(F.desc("p_value")))
    cumulative = p_counts.withColumn("not_smaller", running_count)
    return cumulative.withColumn(
        "p_adjusted", F.max(_holm_scaled_p_value()).over(window.orderBy("p_value"))
    )


def _adjust_with_buckets(p_counts: DataFrame, family: Sequence[str]) -> DataFrame:
    p_value = F.col("p_value")
    bucket = _p_value_bucket(p_value)
    cumulative = with_running_sum(
        p_counts, "not_smaller", F.col("count"), -p_value, -bucket, family
    )
    return truncate_lineage(
        with_running_max(
            cumulative, "p_adjusted", _holm_scaled_p_value(), p_value, bucket, family
        )
    )


def _p_value_bucket(p_value: Column) -> Column:
    return F.floor(
        F.coalesce(F.log2(p_value), F.lit(_LOG2_OF_ZERO)) * _BUCKETS_PER_DOUBLING
    )


def evaluate(
    selections: DataFrame,
    gold: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute overlaps and Holm-adjusted p-values, with one test family per ``by`` group."""
    return holm_bonferroni(
        overlap_significance(count_overlaps(selections, gold, by)), alpha, by
    )

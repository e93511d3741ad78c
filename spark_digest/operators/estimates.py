"""Cheap estimates from mergeable sketches and samples. None of them shuffles the full text."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.functions.dates import utc_day
from spark_digest.functions.numeric import inverse_document_frequency
from spark_digest.model import Lexicon
from spark_digest.operators.counting import count_lemmas
from spark_digest.operators.text import document_lemmas

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14

# A frequent-items sketch tracking M items has an error of at most 3.5 / M of all occurrences.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-partition sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256

_SAMPLE_RESOLUTION = 1 << 32


def approx_vocabulary_size(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Estimate the number of distinct lemmas per UTC ``day`` of ``loaded_at``.

    ``day_lemmas`` is the daily estimate and ``total_lemmas`` the cumulative estimate.
    ``n_lines`` is the exact cumulative line count.
    """
    dated_lines = lines.select("doc_id", utc_day("loaded_at").alias("day"), "text")
    # Add a prefix: the sketch ignores empty strings, and a dictionary may contain an empty lemma.
    prefixed_lemma = F.concat(F.lit(" "), "lemma")
    daily_sketches = (
        document_lemmas(dated_lines, lexicon)
        .groupBy("day")
        .agg(
            F.count_if(F.col("lemma").isNull()).alias("n_lines"),
            F.hll_sketch_agg(prefixed_lemma, _LOG_REGISTERS).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here: there is only one small row per calendar day.
    running_window = Window.orderBy("day")
    return daily_sketches.select(
        "day",
        F.sum("n_lines").over(running_window).alias("n_lines"),
        F.hll_sketch_estimate("sketch").alias("day_lemmas"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "total_lemmas"
        ),
    )


def approx_frequent_lemmas(
    lines: DataFrame,
    lexicon: Lexicon,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Estimate which lemmas account for at least ``min_share`` of the ``total`` occurrences.

    ``term_count`` is accurate to within ``max_error * total``. Every lemma above ``min_share`` is
    returned, and none below ``min_share - 2 * max_error``.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and less than half of min_share")
    max_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    top_k = F.lit(math.ceil(1 / (min_share - max_error)))
    sketches = (
        document_lemmas(lines, lexicon)
        .filter(F.col("lemma").isNotNull())
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.count("*").alias("total"),
            F.call_function(
                "approx_top_k_accumulate", F.col("lemma"), max_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that input without lemmas yields no rows instead of an empty sketch.
    merged = sketches.groupBy(F.lit(0).alias("corpus")).agg(
        F.sum("total").alias("total"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    frequent_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        merged.select("total", F.inline(frequent_items))
        .filter(F.col("count") >= (min_share - max_error) * F.col("total"))
        .select(
            F.col("item").alias("lemma"), F.col("count").alias("term_count"), "total"
        )
    )


def approx_idf_from_sample(
    lines: DataFrame, lexicon: Lexicon, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate IDF weights from a random ``fraction`` of the lines, scaled up to all ``n_lines``.

    Lines are sampled by a hash of their ID, so the sample is stable across reruns and task retries.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must lie above 0 and at most 1, not {fraction}")
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_SAMPLE_RESOLUTION))
    counts = count_lemmas(
        lines.filter(hash_bucket < fraction * _SAMPLE_RESOLUTION), lexicon
    )
    doc_freq = F.least(F.rint(F.col("doc_freq") / fraction).cast("bigint"), "n_lines")
    return (
        counts.filter(F.col("lemma").isNotNull())
        .withColumn("n_lines", lines.agg(F.count("*")).scalar())
        .select("lemma", "n_lines", doc_freq.alias("doc_freq"))
        .withColumn(
            "idf", inverse_document_frequency(F.col("n_lines"), F.col("doc_freq"))
        )
    )


def approx_score_quantiles(
    ranked: DataFrame, by: str, quantiles: Mapping[str, float], accuracy: int = 1000
) -> DataFrame:
    """Estimate named ``quantiles`` of sentence ``score`` per ``by`` group, for threshold tuning.

    Each estimate is an observed score with a rank error of at most ``n_sentences / accuracy``.
    """
    group_stats = ranked.groupBy(by).agg(
        F.count("*").alias("n_sentences"),
        F.percentile_approx("score", list(quantiles.values()), accuracy).alias(
            "estimates"
        ),
    )
    quantile_cols = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    return group_stats.select(by, "n_sentences", *quantile_cols)

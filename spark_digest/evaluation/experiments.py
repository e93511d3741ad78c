"""Compare sentence selection methods. All variants of an experiment share one pass over the text.

``scores`` is the output of ``compute_raw_scores``. ``gold`` holds the distinct ``doc_id`` and
``sentence_id`` keys of the sentences that a good summary should include.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.evaluation.consensus import SENTENCE_KEY
from spark_digest.evaluation.significance import (
    DEFAULT_ALPHA,
    count_overlaps,
    holm_bonferroni,
    overlap_significance,
    aggregate_overlaps,
)
from spark_digest.functions.numeric import divide_or_zero, total
from spark_digest.functions.variants import variant_structs
from spark_digest.operators.scoring import (
    DEFAULT_REDUCTION_RATIO,
    choose_sentences,
    mark_kept,
    penalize_length,
    rank_sentences,
)
from spark_digest.plans.partitioning import shuffle_join

METHODS = ("aligned", "positional", "lead")

# Weighting schemes for the lemma-by-sentence matrix, given a lemma's term frequency in the document
# and its IDF. The first is the scheme currently in use and serves as the baseline.
WEIGHTINGS: Mapping[str, Callable[[Column, Column], Column]] = {
    "tfidf": lambda tf, idf: tf * idf,
    "idf": lambda tf, idf: idf,
    "log_tfidf": lambda tf, idf: F.log1p(tf * idf),
    "log_idf": lambda tf, idf: F.log1p(idf),
}


def flag_selections_by_method(
    scores: DataFrame, reduction_ratio: float = DEFAULT_REDUCTION_RATIO
) -> DataFrame:
    """Add a boolean column for each of :data:`METHODS`, flagging the sentences it selects.

    The first two methods are the length penalties; ``lead`` selects the same number of sentences
    from the start of the document. ``score`` uses the aligned penalty.
    """
    positional = choose_sentences(scores, reduction_ratio, "positional").select(
        *scores.columns, F.col("kept").alias("positional")
    )
    position = F.row_number().over(Window.partitionBy("doc_id").orderBy("sentence_id"))
    return (
        choose_sentences(positional, reduction_ratio)
        .withColumnRenamed("kept", "aligned")
        .withColumn("lead", position <= F.col("n_kept"))
    )


def selection_by_length(
    scores: DataFrame, reduction_ratio: float = DEFAULT_REDUCTION_RATIO
) -> DataFrame:
    """Count the sentences selected under each length penalty, grouped by ``n_lemmas``."""
    aligned = F.col("aligned")
    positional = F.col("positional")
    return (
        flag_selections_by_method(scores, reduction_ratio)
        .groupBy("n_lemmas")
        .agg(
            F.count("*").alias("n_sentences"),
            F.avg("score").alias("mean_score"),
            F.count_if(aligned).alias("n_kept"),
            F.count_if(positional).alias("n_kept_positional"),
            F.count_if(aligned & positional).alias("n_kept_both"),
        )
    )


def compare_summarizers(
    scores: DataFrame,
    gold: DataFrame,
    articles: DataFrame,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Evaluate each ``method`` against the gold sentences, per ``section`` of ``articles``.

    ``expected_overlap`` is the overlap expected from random selection. ``n_rejected`` counts the
    articles where the method is significantly better than random, with one test family per method.
    """
    method_flags = variant_structs(
        "method", {method: {"kept": F.col(method)} for method in METHODS}
    )
    gold_sentences = shuffle_join(
        flag_selections_by_method(scores, reduction_ratio), gold, SENTENCE_KEY
    )
    overlaps = aggregate_overlaps(
        gold_sentences.select("*", F.inline(method_flags)), by=["method"]
    )
    test_results = holm_bonferroni(
        overlap_significance(overlaps), alpha, family=["method"]
    )
    return (
        shuffle_join(test_results, articles.select("doc_id", "section"))
        .groupBy("method", "section")
        .agg(
            F.count("*").alias("n_articles"),
            *_overlap_totals(),
            F.sum(F.col("n_gold") * F.col("n_kept") / F.col("n")).alias(
                "expected_overlap"
            ),
            (F.sum("overlap") / F.sum("n_gold")).alias("recall"),
            F.count_if("rejected").alias("n_rejected"),
        )
    )


def cell_weight_experiment(
    cells: DataFrame,
    gold: DataFrame,
    weightings: Mapping[str, Callable[[Column, Column], Column]] = WEIGHTINGS,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
) -> DataFrame:
    """Compute the ``recall`` of the gold sentences for each matrix ``weighting``.

    ``n_better`` and ``n_worse`` count the articles with higher or lower overlap than the baseline,
    which is the first weighting.
    """

    def score_aggregates(
        weight_fn: Callable[[Column, Column], Column],
    ) -> dict[str, Column]:
        weight = weight_fn(F.col("tf"), F.col("idf"))
        return {"n_lemmas": F.count("*"), "raw": F.sqrt(F.sum(weight * weight))}

    def metric_aggregates(name: str) -> dict[str, Column]:
        overlap = F.col("overlaps")[name]
        baseline = F.col("overlaps")[next(iter(weightings))]
        return {
            "n_gold": total("n_gold"),
            "overlap": total(overlap),
            "recall": F.sum(overlap) / F.sum("n_gold"),
            "n_better": F.count_if(overlap > baseline),
            "n_worse": F.count_if(overlap < baseline),
        }

    by_weighting = variant_structs(
        "weighting", {name: score_aggregates(fn) for name, fn in weightings.items()}
    )
    scores = cells.groupBy(*SENTENCE_KEY).agg(F.inline(by_weighting))
    selections = choose_sentences(scores, reduction_ratio, key=["doc_id", "weighting"])
    overlaps = F.map_from_entries(F.collect_list(F.struct("weighting", "overlap")))
    return (
        count_overlaps(selections, gold, by=["weighting"])
        .groupBy("doc_id", "n_gold")
        .agg(overlaps.alias("overlaps"))
        .agg(
            F.inline(
                variant_structs(
                    "weighting", {name: metric_aggregates(name) for name in weightings}
                )
            )
        )
    )


def tune_penalty_and_ratio(
    scores: DataFrame,
    gold: DataFrame,
    exponents: Sequence[float],
    ratios: Sequence[float],
) -> DataFrame:
    """Run a grid search scored by ``f1`` against the gold sentences, and flag the ``best`` row.

    A sentence's raw score is divided by its lemma count to the power of ``exponent``. Ties in
    ``f1`` go to the higher exponent, then the higher ``reduction_ratio``.
    """
    param_cols = ["exponent", "reduction_ratio"]
    exploded_exponents = F.explode(
        F.lit([float(value) for value in sorted(set(exponents))])
    )
    exploded_ratios = F.explode(F.lit([float(value) for value in sorted(set(ratios))]))

    penalized = penalize_length(
        scores.withColumn("exponent", exploded_exponents), F.col("exponent")
    )
    gold_ranks = shuffle_join(
        rank_sentences(penalized, ["doc_id", "exponent"]), gold, SENTENCE_KEY
    )
    with_ratios = gold_ranks.withColumn("reduction_ratio", exploded_ratios)
    selections = mark_kept(with_ratios, F.col("reduction_ratio"))

    # Placeholder rows keep every parameter combination in the output, even without gold sentences.
    grid = scores.sparkSession.range(1, numPartitions=1).select(
        exploded_exponents.alias("exponent")
    )
    grid = grid.withColumn("reduction_ratio", exploded_ratios)
    # An unpartitioned window is safe here: there is only one row per parameter combination.
    ranking_window = Window.orderBy(
        F.desc("f1"), F.desc("exponent"), F.desc("reduction_ratio")
    )
    return (
        aggregate_overlaps(selections, by=param_cols)
        .unionByName(grid, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(*_overlap_totals())
        .withColumn(
            "f1",
            divide_or_zero(2 * F.col("overlap"), F.col("n_gold") + F.col("n_kept")),
        )
        .withColumn("best", F.row_number().over(ranking_window) == 1)
    )


def _overlap_totals() -> list[Column]:
    return [total(name).alias(name) for name in ("n_gold", "n_kept", "overlap")]

"""Check a model's integrity, vocabulary coverage and drift before use."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.functions.dates import utc_day
from spark_digest.functions.numeric import is_valid_weight, total
from spark_digest.functions.variants import variant_structs
from spark_digest.model import IdfModel
from spark_digest.operators.matrix import document_cells
from spark_digest.operators.scoring import DEFAULT_REDUCTION_RATIO, choose_sentences
from spark_digest.operators.text import document_lemmas
from spark_digest.plans.partitioning import repartition_by_document, shuffle_join


def validate_models(terms: DataFrame) -> DataFrame:
    """Return one row per ``model`` in ``terms`` with validation metrics and a ``valid`` flag.

    A valid model has unique, contiguous vocabulary IDs starting at 0 and no invalid weights.
    ``n_bad_idf`` counts null, NaN, infinite and negative weights, ``n_missing`` counts missing
    IDs, and ``n_repeated`` counts duplicated IDs.
    """
    valid_idf = F.when(is_valid_weight(F.col("idf")), F.col("idf"))
    stats_by_id = terms.groupBy("model", "vocab_id").agg(
        F.count("*").alias("n_terms"),
        F.count_if(valid_idf.isNull()).alias("n_bad_idf"),
        F.min(valid_idf).alias("min_idf"),
        F.max(valid_idf).alias("max_idf"),
    )
    n_expected_ids = F.greatest(F.max("vocab_id").cast("bigint") + 1, F.lit(0))
    n_assigned_ids = F.count_if(F.col("vocab_id") >= 0)
    has_valid_ids = (n_assigned_ids == n_expected_ids) & (
        F.sum("n_terms") == n_expected_ids
    )
    return stats_by_id.groupBy("model").agg(
        F.sum("n_terms").alias("n_terms"),
        F.sum("n_bad_idf").alias("n_bad_idf"),
        F.min("min_idf").alias("min_idf"),
        F.max("max_idf").alias("max_idf"),
        (n_expected_ids - n_assigned_ids).alias("n_missing"),
        F.count_if(F.col("n_terms") > 1).alias("n_repeated"),
        (has_valid_ids & (F.sum("n_bad_idf") == 0)).alias("valid"),
    )


def model_drift(old: IdfModel, new: IdfModel) -> DataFrame:
    """Compare two models lemma by lemma; ``status`` is ``added``, ``removed`` or ``both``."""

    def prefix_cols(model: IdfModel, name: str) -> DataFrame:
        return model.known_terms.withColumnsRenamed(
            {"vocab_id": f"{name}_vocab_id", "idf": f"{name}_idf"}
        )

    status = (
        F.when(F.col("old_idf").isNull(), "added")
        .when(F.col("new_idf").isNull(), "removed")
        .otherwise("both")
    )
    return shuffle_join(
        prefix_cols(old, "old"), prefix_cols(new, "new"), ["lemma"], "full"
    ).select(
        "lemma",
        status.alias("status"),
        "old_vocab_id",
        "new_vocab_id",
        "old_idf",
        "new_idf",
        (F.col("new_idf") - F.col("old_idf")).alias("idf_change"),
    )


def unknown_lemmas(
    articles: DataFrame, model: IdfModel, corpus_counts: DataFrame
) -> DataFrame:
    """Return frequency statistics for the out-of-vocabulary lemmas that scoring drops.

    Args:
        articles: documents with an ``outlet`` and ``published_at``.
        model: the model used for scoring.
        corpus_counts: the lemma counts of a corpus. Provides ``corpus_doc_freq``, which shows
            whether training on that corpus could add the lemma to the vocabulary.
    """
    partitioned = repartition_by_document(
        articles.select("doc_id", "outlet", "published_at", "text")
    )
    lemmas = document_lemmas(partitioned, model.lexicon).filter(
        F.col("lemma").isNotNull()
    )
    outlet_stats = (
        model.vocabulary.join_to(lemmas, "anti")
        .groupBy("doc_id", "outlet", "published_at", "lemma")
        .count()
        .groupBy("lemma", "outlet")
        .agg(
            F.sum("count").alias("n_occurrences"),
            F.count("*").alias("n_articles"),
            F.min("published_at").alias("first_seen"),
        )
    )
    lemma_stats = outlet_stats.groupBy("lemma").agg(
        F.sum("n_occurrences").alias("n_occurrences"),
        F.sum("n_articles").alias("n_articles"),
        F.count("outlet").alias("n_outlets"),
        utc_day(F.min("first_seen")).alias("first_day"),
    )
    return shuffle_join(lemma_stats, corpus_counts, ["lemma"], "left").select(
        *lemma_stats.columns, F.zeroifnull("doc_freq").alias("corpus_doc_freq")
    )


def vocabulary_size_sweep(
    documents: DataFrame,
    model: IdfModel,
    sizes: Sequence[int],
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
) -> DataFrame:
    """Measure the effect of truncating the model to its ``vocab_size`` most frequent lemmas.

    ``coverage`` is the fraction of the documents' lemma occurrences that stay in the vocabulary.
    ``n_changed`` counts the documents whose selected sentences differ from those at the largest
    size. All sizes are scored in a single pass.
    """
    sizes = sorted(set(sizes))
    lemmas = document_lemmas(documents, model.lexicon).filter(
        F.col("lemma").isNotNull()
    )
    occurrences = model.vocabulary.join_to(lemmas, "left")

    def count_in_vocab(size: int) -> Column:
        return F.count_if(F.col("vocab_id") < size)

    def aggregate_by_size(
        df: DataFrame, metrics_fn: Callable[[int], dict[str, Column]]
    ) -> DataFrame:
        metric_structs = variant_structs(
            "vocab_size", {size: metrics_fn(size) for size in sizes}
        )
        return df.agg(F.inline(metric_structs))

    vocabulary = aggregate_by_size(
        model.known_terms, lambda size: {"n_lemmas": count_in_vocab(size)}
    )
    coverage = aggregate_by_size(
        occurrences,
        lambda size: {"coverage": F.try_divide(count_in_vocab(size), F.count("*"))},
    )
    selections = _selections_by_size(
        document_cells(documents, model), sizes, reduction_ratio
    )
    metrics = aggregate_by_size(
        selections, lambda size: _vocab_size_metrics(size, sizes[-1])
    )
    return vocabulary.join(coverage, "vocab_size").join(metrics, "vocab_size")


def _selections_by_size(
    cells: DataFrame, sizes: Sequence[int], reduction_ratio: float
) -> DataFrame:
    """Return the selected sentence IDs per document and vocabulary size at which it is scorable."""

    def build_score_aggs(size: int) -> dict[str, Column]:
        squared_weight = F.when(
            F.col("vocab_id") < size, F.col("tfidf") * F.col("tfidf")
        )
        return {
            "n_lemmas": F.count(squared_weight),
            "raw": F.sqrt(F.sum(squared_weight)),
        }

    key = ["doc_id", "vocab_size"]
    scores = (
        cells.groupBy("doc_id", "sentence_id")
        .agg(
            F.inline(
                variant_structs(
                    "vocab_size", {size: build_score_aggs(size) for size in sizes}
                )
            )
        )
        .filter(F.col("n_lemmas") > 0)
    )
    kept_ids = F.sort_array(F.collect_list(F.when(F.col("kept"), F.col("sentence_id"))))
    baseline_window = Window.partitionBy("doc_id").orderBy(F.desc("vocab_size"))
    return (
        choose_sentences(scores, reduction_ratio, key=key)
        .groupBy(*key)
        .agg(F.count("*").alias("n_sentences"), kept_ids.alias("kept_ids"))
        .withColumn(
            "unchanged", F.col("kept_ids") == F.first("kept_ids").over(baseline_window)
        )
    )


def _vocab_size_metrics(size: int, max_size: int) -> dict[str, Column]:
    matches_size = F.col("vocab_size") == size
    n_kept = F.size("kept_ids")
    # A document has no row at a size where none of its sentences are scorable, so count changes
    # as the non-empty summaries at the largest size minus those that are unchanged.
    n_summaries = F.count_if((F.col("vocab_size") == max_size) & (n_kept > 0))
    return {
        "n_sentences": total(F.when(matches_size, F.col("n_sentences"))),
        "n_kept": total(F.when(matches_size, n_kept)),
        "n_changed": n_summaries
        - F.count_if(matches_size & (n_kept > 0) & F.col("unchanged")),
    }

"""Consensus and pairwise agreement between external summarizers.

*Picks* are sentence selections: rows of ``doc_id``, ``tool`` and ``sentence_id``. They may contain
duplicates or reference nonexistent documents or sentences. Duplicates are combined before any
shuffle, and joins are keyed by sentence to avoid skew from documents with many picks.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.plans.partitioning import shuffle_join

SENTENCE_KEY = ("doc_id", "sentence_id")


def picked_by_all(tools: Sequence[str]) -> Column:
    """Return an aggregate expression that is true if a group has a pick from every given tool."""
    if not tools:
        raise ValueError("A consensus needs at least one tool")
    return reduce(operator.and_, (F.bool_or(F.col("tool") == tool) for tool in tools))


def unanimous_picks(picks: DataFrame, tools: Sequence[str]) -> DataFrame:
    """Return the sentence keys picked by all ``tools``, without checking that they exist."""
    grouped = picks.filter(F.col("tool").isin(*tools)).groupBy(*SENTENCE_KEY)
    return (
        grouped.agg(picked_by_all(tools).alias("agreed"))
        .filter("agreed")
        .drop("agreed")
    )


def distinct_picks(picks: DataFrame) -> DataFrame:
    """Deduplicate each tool's picks, dropping null or negative sentence IDs."""
    return (
        picks.filter(F.col("sentence_id") >= 0).select("tool", *SENTENCE_KEY).distinct()
    )


def valid_picks(picks: DataFrame, sentences: DataFrame) -> DataFrame:
    """Return the distinct picks that reference a row in ``sentences``."""
    return shuffle_join(distinct_picks(picks), sentences, SENTENCE_KEY, "semi")


def consensus_sentences(
    picks: DataFrame, sentences: DataFrame, tools: Sequence[str]
) -> DataFrame:
    """Return the rows of ``sentences`` picked by all ``tools``."""
    return shuffle_join(sentences, unanimous_picks(picks, tools), SENTENCE_KEY, "semi")


def tool_agreement(picks: DataFrame, sentences: DataFrame) -> DataFrame:
    """Compute pairwise tool agreement over the documents where both tools have a valid pick.

    ``n_both`` and ``n_either`` count sentences, ``jaccard`` is their ratio and ``mean_jaccard`` is
    the mean per-document ratio. Picks are first aggregated into one set per document and tool, so
    no document contributes more rows than the result contains.
    """
    selections = (
        valid_picks(picks, sentences)
        .groupBy("doc_id", "tool")
        .agg(F.collect_list("sentence_id").alias("picked"))
    )
    left, right = (
        selections.toDF("doc_id", f"tool_{n}", f"picked_{n}") for n in (1, 2)
    )
    n_both = F.size(F.array_intersect("picked_1", "picked_2"))
    n_either = F.size("picked_1") + F.size("picked_2") - n_both
    return (
        shuffle_join(left, right)
        .filter(F.col("tool_1") < F.col("tool_2"))
        .groupBy("tool_1", "tool_2")
        .agg(
            F.count("*").alias("n_articles"),
            F.sum(n_both).alias("n_both"),
            F.sum(n_either).alias("n_either"),
            (F.sum(n_both) / F.sum(n_either)).alias("jaccard"),
            F.avg(n_both / n_either).alias("mean_jaccard"),
        )
    )

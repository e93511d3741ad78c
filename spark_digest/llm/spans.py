"""Utilities for merging half-open spans and removing them from a document's bytes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame) -> DataFrame:
    """Aggregate (``doc_id``, ``start``, ``end``) rows into a sorted ``spans`` array per document.

    Overlapping and adjacent spans are merged.
    """
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast("array<struct<start: int, end: int>>")


def total_length(spans: Column) -> Column:
    """Return the total length of the spans in an array."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, s: acc + s.end - s.start
    )


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from a binary column."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    parts = F.zip_with(
        starts, ends, lambda a, b: F.substring(content, a + 1, b - a).cast("string")
    )
    # The casts only reinterpret the bytes, so splitting a multi-byte character is safe.
    return F.array_join(parts, "").cast("binary")


def gaps_between(spans: Column, start: Column, end: Column) -> Column:
    """Return the parts of ``[start, end)`` not covered by the sorted ``spans``."""
    spans = F.coalesce(spans, empty_spans())

    def clip_gap(lower: Column, upper: Column) -> Column:
        return F.struct(
            F.greatest(lower, start).alias("start"), F.least(upper, end).alias("end")
        )

    bounds = F.array_prepend(spans["end"], start), F.array_append(spans["start"], end)
    return F.filter(F.zip_with(*bounds, clip_gap), lambda gap: gap.end > gap.start)

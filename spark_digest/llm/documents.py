"""Shared input preparation, and document joins that avoid shuffling most of the text."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.plans.partitioning import shuffle_join

# Maximum number of 64-bit words in an id bitmap. Caps the broadcast at about 64 MB.
BITMAP_WORDS = 2**20


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id.

    Ties are broken by row content, so the result is deterministic. The duplicate check reads only
    the ids; if they are unique, no text is shuffled.
    """
    df = documents.filter(F.col("doc_id").isNotNull())
    if df.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return df
    window = Window.partitionBy("row.doc_id").orderBy(F.to_json("row"))
    ranked = df.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.filter(F.col("rank") == 1).select("row.*")


def split_by_bitmap(
    documents: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches for the ids in ``ids_df``.

    The ids are mapped into a bounded-size bitmap, which is broadcast to avoid shuffling documents.
    Bit collisions produce false positives in the first DataFrame.
    """
    word = F.expr(f"pmod(shiftright(doc_id, 6), {BITMAP_WORDS - 1})").alias("word")
    bit = F.expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = ids_df.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    df = documents.select(F.struct("*").alias("row"), word, bit.alias("bit"))
    df = df.join(F.broadcast(bitmap), "word", "left")
    is_set = F.zeroifnull(F.col("bits").bitwiseAND(F.col("bit"))) != 0
    return df.filter(is_set).select("row.*"), df.filter(~is_set).select("row.*")


def with_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto ``df``, which has at most one row per document and is read twice."""
    candidates, _ = split_by_bitmap(texts, df)
    return shuffle_join(candidates, df)


def with_findings(
    texts: DataFrame,
    findings: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Left join ``findings``, which has at most one row per document, onto ``texts``.

    ``transform`` is applied to matched rows and a few bitmap false positives. Other rows skip it.
    """
    candidates, unmatched = split_by_bitmap(texts, findings)
    joined = shuffle_join(candidates, findings, how="left")
    return transform(joined).unionByName(unmatched, allowMissingColumns=True)


def without(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti join ``documents`` against ``excluded_ids`` on ``doc_id``, preserving all columns."""
    candidates, unmatched = split_by_bitmap(documents, excluded_ids)
    return unmatched.unionByName(
        shuffle_join(candidates, excluded_ids.select("doc_id"), how="anti")
    )

"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Documents are grouped by length, then by prefix hash, then by the SHA-256 of the full text, with
singleton groups pruned between steps. Only the last step reads the text a second time, and no
step shuffles it.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.llm.documents import (
    deduplicate_by_id,
    split_by_bitmap,
    select_texts,
    without,
)
from spark_digest.llm.groups import with_group_stats
from spark_digest.plans.lineage import Stage, stored
from spark_digest.plans.partitioning import shuffle_join

WHITE_SPACE = string.whitespace
PREFIX_CHARS = 64


def normalize_text(text: Column, ignored: str = WHITE_SPACE) -> Column:
    """Remove all ``ignored`` characters from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), ignored, text)


def find_exact_duplicates(
    documents: DataFrame, ignored: str = WHITE_SPACE, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Group documents whose texts are identical after removing the ``ignored`` characters.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document. Each group
    keeps the document whose original text has the most characters, breaking ties by smallest id.
    ``prefix_chars`` affects how many texts are hashed in full, but not the result.

    Null, empty and blank texts form one group, and long texts are not truncated. Rows with a null
    id are dropped, the rest are deduplicated by id, and other columns are ignored. Empty input
    returns no rows.
    """
    return _group_duplicates(
        select_texts(deduplicate_by_id(documents)), ignored, prefix_chars
    )


def drop_exact_duplicates(
    documents: DataFrame, ignored: str = WHITE_SPACE, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    documents = deduplicate_by_id(documents)

    def find_duplicate_ids() -> DataFrame:
        groups = _group_duplicates(select_texts(documents), ignored, prefix_chars)
        return groups.filter(~F.col("kept")).select("doc_id")

    return without(documents, Stage.build(find_duplicate_ids).rows)


def _group_duplicates(texts: DataFrame, ignored: str, prefix_chars: int) -> DataFrame:
    normalized = normalize_text(F.col("text"), ignored)
    fingerprints = stored(
        texts.select("doc_id", normalized.alias("content")).select(
            "doc_id",
            F.octet_length("content").alias("length"),
            F.xxhash64(F.substring("content", 1, prefix_chars)).alias("prefix"),
        )
    )
    with Stage.write(_filter_duplicate_keys(fingerprints, "length")) as same_length:
        same_prefix = _filter_duplicate_keys(same_length.rows, "length", "prefix")
        # Bitmap false positives are harmless: they end up in singleton groups.
        candidates, _ = split_by_bitmap(texts, same_prefix)
        digest = F.unhex(F.sha2(normalized, 256)).alias("digest")
        digests = stored(
            candidates.select("doc_id", F.length("text").alias("n_chars"), digest)
        )
    groups = with_group_stats(
        digests, ["digest"], best=F.struct(-F.col("n_chars"), "doc_id")
    )

    keep_id = F.coalesce("best.doc_id", "doc_id")
    return shuffle_join(fingerprints, groups, how="left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def _filter_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return (
        with_group_stats(df, key_cols)
        .filter(F.col("group_size") > 1)
        .drop("group_size")
    )

"""Compute the lemma counts of a corpus.

The counts table has one row per ``lemma`` with its ``term_count`` and ``doc_freq``, and one row
with a null lemma whose ``doc_freq`` is the number of documents. Counts are additive, so tasks can
aggregate partial results and a model can be updated incrementally without rereading old text.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spark_digest.model import Lexicon
from spark_digest.operators.text import document_lemmas
from spark_digest.plans.partitioning import repartition_by_document
from spark_digest.plans.workers import register_module_by_value

register_module_by_value(__name__)

_COUNTS_SCHEMA = "lemma string, term_count bigint, doc_freq bigint"

# Counting needs many times its input size in memory, so batches are sliced to about this size.
_SLICE_BYTES = 2 * 1024 * 1024


def count_lemmas(
    documents: DataFrame, lexicon: Lexicon, by: Sequence[str] = ()
) -> DataFrame:
    """Return the lemma counts of the documents, grouped by the ``by`` columns.

    Each document is one row, so batches are aggregated map-side and only counts are shuffled.
    This requires broadcasting the lexicon. Falls back to joins if the lexicon is too large to
    broadcast, or if its stop words and dictionary differ in case sensitivity.
    """
    settings = lexicon.settings
    if not lexicon.is_small or not (
        settings.lowercase or settings.case_sensitive_stop_words
    ):
        return _count_by_joins(documents, lexicon, by)
    lookup = documents.sparkSession.sparkContext.broadcast(_build_lemma_lookup(lexicon))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_batch(chunk, lookup.value)
            for batch in batches
            for chunk in _slice_batch(batch)
        )

    words = settings.normalize(settings.clean(F.coalesce("text", F.lit(""))))
    group_key = F.to_json(F.struct(*by)) if by else F.lit("")
    normalized = documents.select(*by, group_key.alias("_group"), words.alias("_words"))
    schema = StructType(
        [*normalized.schema[: len(by)], *StructType.fromDDL(_COUNTS_SCHEMA)]
    )
    return merge_counts(normalized.mapInArrow(count_partition, schema), by)


def merge_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts into one row per lemma and ``by`` group."""
    return counts.groupBy(*by, "lemma").agg(
        F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq")
    )


def _build_lemma_lookup(lexicon: Lexicon) -> pa.Table:
    """Build the ``word`` to ``lemma`` lookup table. Stop words have a null lemma and sort first."""
    lookup = lexicon.stop_list.table.selectExpr(
        "stop_key AS word", "string(NULL) AS lemma"
    )
    if lexicon.dictionary is not None:
        lookup = lookup.union(lexicon.dictionary.table)
    return lookup.toArrow().sort_by("lemma", null_placement="at_start")


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``_SLICE_BYTES`` of text."""
    end_offsets = np.cumsum(
        pc.binary_length(batch["_words"]).to_numpy(), dtype=np.int64
    )
    start_rows = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*start_rows, len(batch)]))


def _count_batch(batch: pa.RecordBatch, lookup: pa.Table) -> pa.RecordBatch:
    n_rows = len(batch)
    tokens = pc.split_pattern(batch["_words"], " ")
    words = tokens.flatten().dictionary_encode()
    lemmas = _lookup_lemmas(words.dictionary, lookup).dictionary_encode()

    # ID 0 is reserved for the null lemma, which is counted once per row.
    lemma_ids = (lemmas.indices.fill_null(-1).to_numpy().astype(np.int64) + 1)[
        words.indices
    ]
    cells = (lemma_ids * n_rows + tokens.value_parent_indices())[lemma_ids > 0]
    cells, counts = np.unique(np.append(cells, np.arange(n_rows)), return_counts=True)

    rows = cells % n_rows
    group_first_row = pc.index_in(batch["_group"], batch["_group"]).to_numpy()
    keys, key_indices = np.unique(
        cells - rows + group_first_row[rows], return_inverse=True
    )
    group_cols = {
        name: batch[name].take(keys % n_rows) for name in batch.column_names[:-2]
    }
    lemma_values = pa.concat_arrays(
        [pa.nulls(1, lemmas.dictionary.type), lemmas.dictionary]
    )
    totals = {
        "term_count": np.bincount(key_indices, counts).astype(np.int64),
        "doc_freq": np.bincount(key_indices),
    }
    return pa.record_batch(
        group_cols | {"lemma": lemma_values.take(keys // n_rows)} | totals
    )


def _lookup_lemmas(words: pa.Array, lookup: pa.Table) -> pa.Array:
    """Return each word's lemma, or null for stop words and empty strings."""
    indices = pc.index_in(words, lookup["word"])
    lemmas = pc.if_else(
        indices.is_null(), words, lookup["lemma"].take(indices).combine_chunks()
    )
    return pc.if_else(pc.equal(words, ""), None, lemmas)


def _count_by_joins(
    documents: DataFrame, lexicon: Lexicon, by: Sequence[str]
) -> DataFrame:
    lemmas = document_lemmas(
        repartition_by_document(documents.select("doc_id", *by, "text")), lexicon
    )
    # Detect duplicates by sorting. Few lemmas repeat in short documents, so grouping by document
    # and lemma would build a hash table as large as the partition for no benefit.
    prev_lemma = F.lag("lemma").over(Window.partitionBy("doc_id", *by).orderBy("lemma"))
    return (
        lemmas.withColumn(
            "is_first", F.coalesce(prev_lemma != F.col("lemma"), F.lit(True))
        )
        .groupBy(*by, "lemma")
        .agg(F.count("*").alias("term_count"), F.count_if("is_first").alias("doc_freq"))
    )

"""Near-duplicate detection with SimHash (Charikar, 2002).

A single scan computes a 64-bit fingerprint per text. A self-join on the fingerprints' binary trie
finds similar pairs, which are grouped into connected components. Exact duplicates share a
fingerprint, so they are inserted into the trie once and never paired with each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_digest.llm.arrays import counts_to_run_ids, concat_ranges
from spark_digest.llm.blocks import LOWER_NON_SPACE, text_blocks
from spark_digest.llm.documents import deduplicate_by_id, select_texts, without
from spark_digest.llm.groups import component_roots, with_group_stats
from spark_digest.llm.hashing import hash_spans
from spark_digest.llm.trie_join import find_pairs_within_distance
from spark_digest.plans.lineage import Stage, stored


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` (bigint) of each row.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words
    (or the whole text, if shorter) is joined with spaces and hashed with XXH64. A fingerprint bit
    is set if it is set in more than half of the hashes. Texts with no words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint_fn = partial(_fingerprint_batches, shingle_words)
    return select_texts(documents).mapInArrow(
        fingerprint_fn, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents transitively linked by fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in the component.

    Null, empty and blank texts get fingerprint 0 and are matched like any other text. Long texts
    are not truncated. Rows with a null ID are dropped, the rest are deduplicated by ID, and extra
    columns are ignored. Empty input returns no rows.
    """
    return _find_components(deduplicate_by_id(documents), shingle_words, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the lowest-ID row of each :func:`find_near_duplicates` component, with all columns."""
    documents = deduplicate_by_id(documents)

    def find_duplicate_ids() -> DataFrame:
        components = _find_components(documents, shingle_words, max_distance)
        return components.filter(F.col("doc_id") != F.col("component_id")).select(
            "doc_id"
        )

    return without(documents, Stage.build(find_duplicate_ids).rows)


def _find_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def assign_roots() -> DataFrame:
        fingerprints = stored(compute_fingerprints(documents, shingle_words))
        roots = component_roots(find_pairs_within_distance(fingerprints, max_distance))
        joined = fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return joined.withColumn("root", F.coalesce("root", "fingerprint"))

    components = with_group_stats(
        Stage.build(assign_roots).rows, ["root"], component_id=F.col("doc_id")
    )
    return components.select("doc_id", "fingerprint", "component_id")


def _fingerprint_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = block.words(LOWER_NON_SPACE)
        n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], n_shingles)
        ends = starts + np.repeat(np.minimum(words.counts, width), n_shingles)
        hashes = hash_spans(
            words.joined, words.offsets[starts], words.offsets[ends] - 1
        )
        fingerprints = _majority_bits(hashes, n_shingles)
        yield pa.record_batch(
            {"doc_id": block.rows["doc_id"], "fingerprint": fingerprints}
        )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each run of hashes, counting one byte at a time."""
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    bin_offsets = counts_to_run_ids(counts) * 256
    signed = hashes.view(np.int64)
    bit_counts = [
        np.bincount(
            bin_offsets + ((signed >> shift) & 255), minlength=256 * len(counts)
        ).reshape(-1, 256)
        @ byte_to_bits
        for shift in range(0, 64, 8)
    ]
    is_majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()

"""Near-duplicate criteria for passages, and exact verification of text fragment pairs.

Positions are shingle offsets from the start of the document; shingle i starts at word i.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    sliding_reduce,
)
from spark_digest.llm.blocks import LOWER_NON_SPACE, TextBlock, text_blocks
from spark_digest.llm.documents import with_text
from spark_digest.llm.exchange import to_record_batch, to_spark_schema
from spark_digest.llm.hashing import combine, mix
from spark_digest.plans.partitioning import shuffle_join

PASSAGE_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("source_id", "i8"),
        ("source_start", "i4"),
        ("source_end", "i4"),
        ("similarity", "f8"),
    ]
)

CODE_BYTES = 4

_EPSILON = 1e-6

# (start, end, source_start, source_end, similarity)
Match = tuple[int, int, int, int, float]


@dataclass(frozen=True)
class PassageRule:
    """Settings for near-duplicate passage detection.

    Two passages of at least ``min_words`` words are near duplicates if they begin and end with
    shared shingles and the multiset Jaccard index of their shingles is at least ``similarity``.
    A-Z is lowercased and words are split on ASCII whitespace.

    A pair becomes a candidate if ``min_hashes`` of its ``n_hashes`` min-hashes match. Identical
    passages always do, and with the defaults recall is 99% at a similarity of 0.8.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 8
    min_hashes: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words < self.min_words:
            raise ValueError("shingle_words must be positive and less than min_words")
        if not 1 <= self.min_hashes <= self.n_hashes < 128:
            raise ValueError(
                "min_hashes must be between 1 and n_hashes, which is below 128"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def width(self) -> int:
        """The minimum number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    def shingles(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets for :func:`word_codes` split at ``bounds``."""
        hashes = words.astype(np.uint64)
        for offset in range(1, self.shingle_words):
            hashes = combine(hashes[:-1], words[offset:])
        counts = np.maximum(np.diff(bounds) - self.shingle_words + 1, 0)
        return mix(hashes[concat_ranges(bounds[:-1], counts)]), counts_to_offsets(
            counts
        )

    def fragment_shingles(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and offsets for a block of rows from :func:`with_fragments`."""
        return self.shingles(block.data.view(np.uint32), block.offsets // CODE_BYTES)


def word_codes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each word in a block, and the offset of each text's first word."""
    words = block.words(LOWER_NON_SPACE)
    return words.hashes().astype(np.uint32), words.bounds


def with_fragments(
    requests: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Add to each distinct row the slice of its document from shingle ``start`` up to ``end``.

    This *fragment* is stored in ``text`` as word codes, which are smaller than the words and need
    not be tokenized and hashed again. ``doc_id`` must be the first column.
    """

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            (codes, bounds), request_lists = word_codes(block), block.rows["wanted"]
            rows = pa.RecordBatch.from_struct_array(request_lists.flatten())
            doc_indices = counts_to_run_ids(request_lists.value_lengths().to_numpy())
            spans = np.stack(
                [rows["start"], rows["end"].to_numpy() + rule.shingle_words - 1]
            )
            spans = np.minimum(bounds[doc_indices] + spans, bounds[doc_indices + 1])
            fragments = [codes[start:end].tobytes() for start, end in spans.T.tolist()]
            rows = rows.add_column(0, "doc_id", pa.array(block.ids[doc_indices]))
            yield rows.append_column("text", pa.array(fragments, pa.binary()))

    request_struct = F.struct(*requests.columns[1:])
    requests_by_doc = requests.groupBy("doc_id").agg(
        F.collect_set(request_struct).alias("wanted")
    )
    schema = requests.withColumn("text", F.lit(None).cast("binary")).schema
    return with_text(requests_by_doc, texts).mapInArrow(extract_fragments, schema)


def verify(candidates: DataFrame, fragments: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the near-duplicate passages in candidate fragment pairs as ``PASSAGE_DTYPE`` rows.

    Each candidate is a fragment that references a source by ``source_id``, ``source_start`` and
    ``source_end``, with the estimated ``shift`` from its own positions to those in the source.
    """
    source_key = ["source_id", "source_start", "source_end"]
    sources = fragments.select("doc_id", "start", "end", "text").toDF(
        *source_key, "source_text"
    )
    pairs = shuffle_join(candidates, sources, source_key)
    return pairs.mapInArrow(
        partial(_verify_batches, rule), to_spark_schema(PASSAGE_DTYPE)
    )


def drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical ranges, keep the earliest source."""
    window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), *PASSAGE_DTYPE.names[3:]
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        passages.withColumn("reach", F.zeroifnull(prev_max_end))
        .filter("end > reach")
        .drop("reach")
    )


def _verify_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        shingled = map(
            rule.fragment_shingles, (block, TextBlock.of(block.rows, "source_text"))
        )
        queries, sources = (
            np.split(hashes, offsets[1:-1]) for hashes, offsets in shingled
        )
        locations = block.rows.select(
            ["doc_id", "start", "source_id", "source_start", "shift"]
        )
        matches = [
            (
                doc_id,
                start + a,
                start + b,
                source_id,
                source_start + c,
                source_start + d,
                similarity,
            )
            for query, source, doc_id, start, source_id, source_start, shift in zip(
                queries, sources, *locations.to_pydict().values()
            )
            for a, b, c, d, similarity in similar_passages(
                query, source, start + shift - source_start, rule
            )
        ]
        yield to_record_batch(np.array(matches, PASSAGE_DTYPE))


def similar_passages(
    query: np.ndarray, source: np.ndarray, shift: int, rule: PassageRule
) -> Iterator[Match]:
    """Yield the near-duplicate ranges of two shingle sequences, with their similarity.

    In periodic text a shingle matches many source positions, and the one nearest to ``shift`` may
    be the wrong one. Identical passages are still found in that case.
    """
    if min(len(query), len(source)) < rule.width:
        return
    if shift >= 0 and np.array_equal(query, source[shift:][: len(query)]):
        yield 0, len(query), shift, shift + len(query), 1.0
        return
    query_pos, source_pos = _align_shingles(query, source, shift)
    if len(query_pos) < rule.similarity * rule.width - _EPSILON:
        return
    is_uncovered = np.zeros(len(query), bool)
    is_uncovered[query_pos] = True
    for match in _aligned_passages(query, source, query_pos, source_pos, rule):
        is_uncovered[match[0] : match[1]] = False
        yield match
    has_long_run = (
        query_pos[rule.width - 1 :] - query_pos[: 1 - rule.width] < rule.width
    ).any()
    if has_long_run and is_uncovered.any():
        for start, source_start in _equal_windows(query, source, rule.width):
            if is_uncovered[start : start + rule.width].any():
                yield start, start + rule.width, source_start, source_start + rule.width, 1.0


def _equal_windows(
    query: np.ndarray, source: np.ndarray, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the query and source starts of a few identical windows that cover all such windows."""
    query, source = (
        sliding_reduce(combine, side.astype(np.uint64), width)
        for side in (query, source)
    )
    window_hashes, first_positions = np.unique(source, return_index=True)
    indices = np.searchsorted(window_hashes, query) % len(window_hashes)
    starts = np.flatnonzero(window_hashes[indices] == query)
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
        for start in np.union1d(run[::width], run[-1:]):
            yield start, first_positions[indices[start]]


def _aligned_passages(
    query: np.ndarray,
    source: np.ndarray,
    query_pos: np.ndarray,
    source_pos: np.ndarray,
    rule: PassageRule,
) -> Iterator[Match]:
    """Yield the near-duplicate passages in an alignment of shared shingles.

    The alignment is split into segments wherever the unmatched text is as long as a passage. Each
    segment is checked as a whole first, falling back to its longest order-preserving parts.
    """

    def verify_range(first: int, last: int) -> Iterator[Match]:
        start, end = query_pos[first], query_pos[last] + 1
        source_start = source_pos[first : last + 1].min()
        source_end = source_pos[first : last + 1].max() + 1
        if min(end - start, source_end - source_start) >= rule.width:
            similarity = jaccard(query[start:end], source[source_start:source_end])
            if similarity >= rule.similarity:
                yield start, end, source_start, source_end, similarity

    for segment in _long_runs(
        np.arange(len(query_pos)), np.diff(query_pos) > rule.width, rule
    ):
        if segment_matches := list(verify_range(segment[0], segment[-1])):
            yield from segment_matches
            continue
        for run in _long_runs(segment, np.diff(source_pos[segment]) <= 0, rule):
            for first, last in _find_dense_ranges(
                query_pos[run], source_pos[run], rule
            ):
                yield from verify_range(run[first], run[last])


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard index of two multisets."""
    if np.array_equal(left, right):
        return 1.0
    left, right = np.sort(left), np.sort(right)
    duplicate_rank = np.arange(len(left)) - left.searchsorted(left)
    n_shared = np.count_nonzero(
        duplicate_rank < right.searchsorted(left, "right") - right.searchsorted(left)
    )
    return n_shared / (len(left) + len(right) - n_shared)


def farthest_not_below(scores: np.ndarray, tolerance: float) -> np.ndarray:
    """For each index, return the last index whose score is at most ``tolerance`` lower."""
    suffix_max = np.maximum.accumulate(scores[::-1])
    return len(scores) - 1 - np.searchsorted(suffix_max, scores - tolerance - _EPSILON)


def _align_shingles(
    query: np.ndarray, source: np.ndarray, shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and source positions of shared shingles, using offsets nearest ``shift``."""
    id_prefixes = (
        np.unique(np.concatenate([query, source]), return_inverse=True)[1] << 32
    )
    expected = id_prefixes[: len(query)] + np.clip(
        np.arange(len(query)) + shift, 0, len(source)
    )
    source_keys = np.sort(id_prefixes[len(query) :] + np.arange(len(source)))
    source_keys = np.concatenate([[-(2**62)], source_keys, [2**62]])
    indices = np.searchsorted(source_keys, expected)
    nearest = source_keys[
        indices
        - (expected - source_keys[indices - 1] < source_keys[indices] - expected)
    ]
    query_pos = np.flatnonzero(nearest >> 32 == expected >> 32)
    return query_pos, nearest[query_pos] & 0xFFFFFFFF


def _long_runs(
    indices: np.ndarray, breaks: np.ndarray, rule: PassageRule
) -> list[np.ndarray]:
    bounds = np.concatenate([[0], breaks.nonzero()[0] + 1, [len(indices)]])
    is_long = bounds[1:] - bounds[:-1] >= rule.similarity * rule.width - _EPSILON
    return [indices[bounds[i] : bounds[i + 1]] for i in is_long.nonzero()[0]]


def _find_dense_ranges(
    query_pos: np.ndarray, source_pos: np.ndarray, rule: PassageRule
) -> list[tuple[int, int]]:
    """Return a few aligned ranges that cover all those meeting the length and similarity minimums.

    With n shared shingles in passages of lengths a and b, the Jaccard index n / (a + b - n) is at
    least s if and only if (1 + s) n >= s (a + b). This can be checked as the difference between two
    entries of one cumulative score.
    """
    threshold = rule.similarity
    first_indices = np.arange(len(query_pos))
    last_indices = farthest_not_below(
        (1 + threshold) * first_indices - threshold * (query_pos + source_pos),
        1 - threshold,
    )
    is_long = (
        np.minimum(
            query_pos[last_indices] - query_pos, source_pos[last_indices] - source_pos
        )
        + 1
        >= rule.width
    )
    ranges: list[tuple[int, int]] = []
    for first, last in zip(
        first_indices[is_long].tolist(), last_indices[is_long].tolist()
    ):
        if not ranges or last > ranges[-1][1]:
            if len(ranges) > 1 and first <= ranges[-2][1]:
                ranges.pop()
            ranges.append((first, last))
    return ranges

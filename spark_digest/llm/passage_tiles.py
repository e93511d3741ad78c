"""Look up high-frequency probes without materializing a row for each pair of fragments.

Probes that first occur in the same document form a *family*, as those of a near-duplicate cluster
do. A family's source fragments and query fragments (*seekers*) are each split into blocks of
bounded size, and a *tile* pairs one block from each side. Within a tile, an inverted index prunes
in bulk the sources that cannot add a word to a query's passages. The rest are compared with the
query until no remaining source could add one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.llm.arrays import counts_to_run_ids, concat_ranges, run_start_mask
from spark_digest.llm.blocks import TextBlock
from spark_digest.llm.documents import split_by_bitmap
from spark_digest.llm.exchange import to_record_batch, to_spark_schema
from spark_digest.llm.passages import (
    PASSAGE_DTYPE,
    PassageRule,
    farthest_not_below,
    similar_passages,
)
from spark_digest.plans.lineage import stored
from spark_digest.plans.partitioning import partition_count, shuffle_join

# Approximate number of shingles on each side of a tile.
SOURCE_SHINGLES = 500_000
SEEKER_SHINGLES = 100_000

# Number of postings evaluated per batch. A typical batch fits in the CPU cache.
_TYPICAL_POSTINGS = 2**14
_MAX_POSTINGS = 2**20

_FRAGMENT_KEY = ["doc_id", "start", "end"]
_TILE_KEY = ["family", "source_block", "seeker_block"]


def search_tiles(
    probes: DataFrame,
    candidates: DataFrame,
    unresolved: DataFrame,
    fragments: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Find passages covering each unresolved fragment's gaps among its probes' ``candidates``."""
    candidates = stored(candidates.select(*_FRAGMENT_KEY, "key").distinct())
    families = candidates.groupBy("key").agg(F.min("doc_id").alias("family"))
    sources = shuffle_join(candidates, families, ["key"]).drop("key").distinct()
    queries = (
        shuffle_join(probes, families, ["key"])
        .filter(F.col("family") < F.col("doc_id"))
        .groupBy(*_FRAGMENT_KEY, "family")
        .agg(F.sort_array(F.collect_list("at")).alias("probes"))
    )
    queries = shuffle_join(
        queries, unresolved.select(*_FRAGMENT_KEY, "gaps"), _FRAGMENT_KEY
    )
    members = stored(
        _assign_tiles(stored(queries.unionByName(sources, allowMissingColumns=True)))
    )
    texts, _ = split_by_bitmap(fragments.select(*_FRAGMENT_KEY, "text"), members)
    rows = shuffle_join(members, texts, _FRAGMENT_KEY)
    # Near duplicates compress so well that AQE would coalesce most tiles into a few tasks.
    tiles = rows.repartition(partition_count(rows.sparkSession), *_TILE_KEY).groupBy(
        *_TILE_KEY
    )

    def search(tile: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(np.array(list(_search_tile(tile, rule)), PASSAGE_DTYPE))
        )

    return tiles.applyInArrow(search, to_spark_schema(PASSAGE_DTYPE))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one block on its side and replicate it across the other side's blocks."""
    is_query = F.col("probes").isNotNull()
    length = F.col("end") - F.col("start")
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum(F.when(~is_query, length)) / SOURCE_SHINGLES).alias("n_source"),
        F.ceil(F.sum(F.when(is_query, length)) / SEEKER_SHINGLES).alias("n_seeker"),
    )

    def explode_block_ids(is_own_side: Column, count_col: str) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64(*_FRAGMENT_KEY), count_col))
        return F.explode(
            F.when(is_own_side, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    return (
        shuffle_join(members, block_counts.dropna(), ["family"])
        .withColumn("source_block", explode_block_ids(~is_query, "n_source"))
        .withColumn("seeker_block", explode_block_ids(is_query, "n_seeker"))
        .drop("n_source", "n_seeker")
    )


class SourceIndex:
    """Positional inverted index over source fragments. A *posting* is a (shingle, source) pair."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, rule: PassageRule
    ) -> None:
        self.shingles = shingles
        self.offsets = offsets
        self.rule = rule
        order = np.argsort(shingles, kind="stable")
        sources = counts_to_run_ids(np.diff(offsets))[order]
        self.places = order - offsets[sources]
        self.heads = np.flatnonzero(run_start_mask(shingles[order], sources))
        self.repeats = np.diff(self.heads, append=len(order))
        self.first_at = self.places[self.heads]
        self.owners = sources[self.heads].astype(np.min_scalar_type(len(offsets)))
        keys = shingles[order[self.heads]]
        is_new_key = run_start_mask(keys)
        self.keys, self.codes = (
            keys[is_new_key],
            ((is_new_key.cumsum() - 1) << 32) + self.owners,
        )

    def names(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's id in this index, or -1 if no source contains it."""
        shingle_ids = np.searchsorted(self.keys[:-1], shingles)
        return np.where(self.keys[shingle_ids] == shingles, shingle_ids, -1)

    def postings(
        self, shingle_ids: np.ndarray, first: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and count of each shingle's postings in a range of sources."""
        starts, ends = (
            np.searchsorted(self.codes, (shingle_ids << 32) + bound)
            for bound in (first, end)
        )
        return starts, ends - starts

    def promising(
        self, shingle_ids: np.ndarray, in_gap: np.ndarray, allowed: np.ndarray
    ) -> Iterator[int]:
        """Yield, in order, the allowed sources that may have a passage overlapping a gap.

        There may be false positives, but no false negatives.
        """
        gaps = np.append(np.flatnonzero(in_gap), 2**62)
        at = np.flatnonzero(shingle_ids >= 0)
        to_gap = gaps[np.searchsorted(gaps, at)] - at
        in_region = self._regions(0, at, 0, to_gap) >= 0
        shingle_ids = shingle_ids[at[in_region]]
        at = at[in_region]
        to_gap = to_gap[in_region]
        if not len(at):
            return
        n_postings = self.postings(shingle_ids, 0, len(allowed))[1].sum()
        batch_size = 1 + min(
            _TYPICAL_POSTINGS * len(allowed) // n_postings, _MAX_POSTINGS // len(at)
        )
        for first in np.unique(np.flatnonzero(allowed) // batch_size) * batch_size:
            starts, counts = self.postings(
                shingle_ids, first, min(first + batch_size, len(allowed))
            )
            postings = concat_ranges(starts, counts)
            sources = self.owners[postings]
            selected = np.flatnonzero(allowed[sources])
            selected = selected[np.argsort(sources[selected], kind="stable")]
            query_indices = counts_to_run_ids(counts)[selected]
            yield from self._similar_sources(
                postings[selected], at[query_indices], to_gap[query_indices]
            ).tolist()

    def _similar_sources(
        self, postings: np.ndarray, at: np.ndarray, to_gap: np.ndarray
    ) -> np.ndarray:
        sources = self.owners[postings]

        # Source-only shingles can be counted when the shared ones occur once and in the same order.
        is_first = run_start_mask(sources)
        deltas = np.diff(self.first_at[postings], prepend=0)
        is_unaligned = np.zeros(len(self.offsets), bool)
        is_unaligned[
            sources[(self.repeats[postings] > 1) | ((deltas <= 0) & ~is_first)]
        ] = True
        n_source_only = np.where(
            is_first | is_unaligned[sources], 0, deltas - 1
        ).cumsum()
        regions = self._regions(sources, at, n_source_only, to_gap)
        aligned_sources = np.unique(sources[(regions >= 0) & ~is_unaligned[sources]])
        needs_check = (regions >= 0) & is_unaligned[sources]
        if not needs_check.any():
            return aligned_sources
        return np.union1d(
            aligned_sources,
            self._dense_sources(regions[needs_check], postings[needs_check]),
        )

    def _dense_sources(self, regions: np.ndarray, postings: np.ndarray) -> np.ndarray:
        """Return the sources that contain enough of a region's shingles, close enough together."""
        pairs, counts = np.unique((regions << 32) + postings, return_counts=True)
        regions = pairs >> 32
        postings = pairs & 0xFFFFFFFF
        n_shared = np.bincount(regions, np.minimum(counts, self.repeats[postings]))
        meets_threshold = n_shared[regions] / self.rule.width >= self.rule.similarity
        regions = regions[meets_threshold]
        postings = postings[meets_threshold]
        repeats = self.repeats[postings]
        regions = regions.repeat(repeats)
        at = self.places[concat_ranges(self.heads[postings], repeats)]
        order = np.argsort((regions << 32) + at, kind="stable")
        is_dense = self._regions(regions[order], at[order], 0, 0) >= 0
        return np.repeat(self.owners[postings], repeats)[order[is_dense]]

    def _regions(
        self,
        groups: np.ndarray | int,
        at: np.ndarray,
        n_unshared: np.ndarray | int,
        to_gap: np.ndarray | int,
    ) -> np.ndarray:
        """Merge overlapping candidate ranges and return each position's region id, or -1 if none.

        ``at`` holds each group's shared positions in order, and ``n_unshared`` the cumulative count
        of shingles found only on the other side. Groups are offset so that no range spans two.
        """
        threshold = self.rule.similarity
        index = np.arange(len(at))
        at = at + np.int64(groups) * int((at.max(initial=0) + 2) * (1 + 2 / threshold))
        last = farthest_not_below(index - threshold * (at + n_unshared), 1 - threshold)
        is_candidate = at[last] - at >= np.maximum(to_gap, self.rule.width - 1)
        max_last = np.maximum.accumulate(np.where(is_candidate, last, -1))
        is_region_start = is_candidate & (np.append(-1, max_last)[:-1] < index)
        return np.where(max_last >= index, is_region_start.cumsum() - 1, -1)


def _search_tile(tile: pa.Table, rule: PassageRule) -> Iterator[tuple]:
    [rows] = (
        tile.sort_by([(name, "ascending") for name in _FRAGMENT_KEY])
        .combine_chunks()
        .to_batches()
    )
    sources = rows.filter(rows["probes"].is_null())
    queries = rows.filter(rows["probes"].is_valid())
    if not len(sources) or not len(queries):
        return
    index = SourceIndex(*rule.fragment_shingles(TextBlock.of(sources)), rule)
    source_ids = sources["doc_id"].to_numpy()
    source_starts = sources["start"].to_numpy()
    shingles, offsets = rule.fragment_shingles(TextBlock.of(queries))
    query_columns = (
        queries.select(["doc_id", "start", "probes", "gaps"]).to_pydict().values()
    )
    for query, doc_id, start, probes, gaps in zip(
        np.split(shingles, offsets[1:-1]), *query_columns
    ):
        in_gap = np.zeros(len(query), bool)
        for gap in gaps:
            in_gap[gap["start"] - start : gap["end"] - start] = True
        matches = find_additional_passages(
            index, query, np.array(probes) - start, in_gap, source_ids < doc_id
        )
        for i, (a, b, c, d, similarity) in matches:
            yield doc_id, start + a, start + b, source_ids[i], source_starts[
                i
            ] + c, source_starts[i] + d, similarity


def find_additional_passages(
    index: SourceIndex,
    query: np.ndarray,
    probes: np.ndarray,
    in_gap: np.ndarray,
    allowed: np.ndarray,
) -> Iterator[tuple]:
    """Yield ``(source_idx, match)`` for each match that covers a new word.

    Only allowed sources that contain a probe are searched.
    """
    shingle_ids = index.names(query)
    starts, counts = index.postings(shingle_ids[probes], 0, len(allowed))
    postings = concat_ranges(starts, counts)
    at = np.repeat(probes, counts)
    shifts = np.full(len(allowed), 2**62)
    np.minimum.at(shifts, index.owners[postings], index.first_at[postings] - at)
    is_pending = allowed & (shifts < 2**62)
    overlap = index.rule.shingle_words - 1
    kernel = np.ones(overlap + 1, bool)
    is_uncovered = ~np.convolve(~in_gap, kernel)
    while is_pending.any() and (n_uncovered := is_uncovered.sum()):
        for source_idx in index.promising(
            shingle_ids, np.convolve(is_uncovered, kernel, "valid"), is_pending
        ):
            is_pending[: source_idx + 1] = False
            source = index.shingles[
                index.offsets[source_idx] : index.offsets[source_idx + 1]
            ]
            for match in similar_passages(
                query, source, shifts[source_idx], index.rule
            ):
                if (
                    uncovered_in_match := is_uncovered[match[0] : match[1] + overlap]
                ).any():
                    uncovered_in_match[:] = False
                    yield source_idx, match
            if is_uncovered.sum() < n_uncovered:
                break
        else:
            return

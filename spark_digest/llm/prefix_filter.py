"""Prefix filtering: select the shingles to look up in order to find all sources of a fragment.

A range can have a source only if it is *dense*, meaning that enough of its shingles occur in
earlier documents. Its rarest shingles are removed until it is no longer dense, so any source must
contain one of these *probes*. Common lines that are too short to be a passage trigger no lookup.

Only ranges that overlap a *gap* between the passages found so far can cover a new word. Such a
range is considered regardless of how short the gap is or how far it extends into those passages.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spark_digest.llm.arrays import (
    counts_to_run_ids,
    concat_ranges,
    run_start_indices,
    run_start_mask,
)
from spark_digest.llm.blocks import TextBlock
from spark_digest.llm.exchange import (
    Exchange,
    ShuffleStep,
    plan_exchange,
    make_records,
    run_exchange,
)
from spark_digest.llm.passages import CODE_BYTES, PassageRule, farthest_not_below

_FIELDS = [
    ("key", "i8"),
    ("doc_id", "i8"),
    ("start", "i4"),
    ("at", "i4"),
    ("to_gap", "i4"),
]
_OCCURRENCE_DTYPE = np.dtype([*_FIELDS, ("is_open", "?")])
_SEEN_DTYPE = np.dtype([*_FIELDS, ("group_size", "i8")])

# Shingles whose document frequencies are within this factor are treated as equally rare.
_RARITY_STEP = 4


def dense_shingles(
    fragments: DataFrame, rule: PassageRule, hot_records: int
) -> DataFrame:
    """Return the shingles in dense ranges that overlap a fragment's ``gaps``.

    Each row has the fragment's ``doc_id`` and ``start``, the shingle's position ``at``, its hash
    ``key``, its distance ``to_gap``, and its approximate document frequency ``group_size``.
    """
    extract = partial(_extract_occurrences, rule)
    exchange = plan_exchange(
        fragments, extract, _OCCURRENCE_DTYPE, CODE_BYTES, hot_records
    )
    by_shingle = ShuffleStep(
        exchange.route_by_key, partial(_filter_previously_seen, exchange), _SEEN_DTYPE
    )
    by_document = ShuffleStep(
        lambda rows: rows["doc_id"], partial(_keep_dense, rule), _SEEN_DTYPE
    )
    return run_exchange(exchange, fragments, extract, by_shingle, by_document)


def _extract_occurrences(rule: PassageRule, block: TextBlock) -> np.ndarray:
    shingles, offsets = rule.fragment_shingles(block)
    row_indices = counts_to_run_ids(np.diff(offsets))
    starts = block.rows["start"].to_numpy()
    gaps = block.rows["gaps"]
    positions = concat_ranges(starts, np.diff(offsets))
    has_gaps = (gaps.value_lengths().to_numpy() > 0)[row_indices]
    position_fields = {
        "start": starts[row_indices],
        "at": positions,
        "to_gap": _distance_to_next_gap(gaps, row_indices, positions),
    }
    # Positions only matter in fragments with gaps. Zero the rest, as zeros are free to shuffle.
    position_fields = {
        name: values * has_gaps for name, values in position_fields.items()
    }
    doc_ids = block.ids[row_indices]
    return make_records(
        _OCCURRENCE_DTYPE,
        key=shingles,
        doc_id=doc_ids,
        is_open=has_gaps,
        **position_fields,
    )


def _distance_to_next_gap(
    gaps: pa.ListArray, row_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each position's distance to its row's next gap: 0 in one, int32 max after the last."""
    row_offsets = counts_to_run_ids(gaps.value_lengths().to_numpy()) << 32
    packed_positions = (row_indices << 32) + positions
    starts, ends = (
        row_offsets + np.asarray(bounds) for bounds in gaps.flatten().flatten()
    )
    next_starts = np.append(starts, 2**62)[
        np.searchsorted(ends, packed_positions, "right")
    ]
    return (next_starts - packed_positions).clip(0, 2**31 - 1)


def _filter_previously_seen(exchange: Exchange, occurrences: np.ndarray) -> np.ndarray:
    """Keep occurrences in fragments with gaps whose shingle also appears in an earlier document."""
    order = np.argsort(occurrences["key"])
    is_new_key = np.append(run_start_mask(occurrences["key"][order]), True)
    duplicates = order[~(is_new_key[:-1] & is_new_key[1:])]
    duplicates = duplicates[
        np.lexsort((occurrences["doc_id"][duplicates], occurrences["key"][duplicates]))
    ]
    keys = occurrences["key"][duplicates]
    doc_ids = occurrences["doc_id"][duplicates]
    group_starts = run_start_indices(run_start_mask(keys))

    is_seen = np.zeros(len(occurrences), bool)
    doc_freqs = np.zeros(len(occurrences), np.int64)
    is_seen[duplicates] = doc_ids > doc_ids[group_starts]
    is_seen[exchange.after_sampled(occurrences)[0]] = True
    doc_freqs[duplicates] = np.bincount(group_starts, run_start_mask(keys, doc_ids))[
        group_starts
    ]
    is_seen &= occurrences["is_open"]
    rows = occurrences[is_seen]
    doc_freqs = np.maximum(doc_freqs[is_seen], exchange.estimated_sizes(rows))
    return make_records(
        _SEEN_DTYPE, group_size=doc_freqs, **{name: rows[name] for name, _ in _FIELDS}
    )


def _keep_dense(rule: PassageRule, seen: np.ndarray) -> np.ndarray:
    """Keep the occurrences that fall in a dense range.

    A bucket's documents are concatenated, which may add dense ranges but never loses one.
    """
    seen = seen[np.lexsort((seen["at"], seen["doc_id"]))]
    deltas = np.where(
        run_start_mask(seen["doc_id"]), rule.width**2, np.diff(seen["at"], prepend=0)
    )
    return seen[_in_dense_range(deltas.cumsum(), seen["to_gap"], rule)]


def probe_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each row's sorted ``seen`` array of :func:`dense_shingles`, keeping only probes."""
    for batch in batches:
        counts = batch["seen"].value_lengths().to_numpy()
        seen, ends = (
            pa.RecordBatch.from_struct_array(batch["seen"].flatten()),
            counts.cumsum()[:-1],
        )
        row_indices, positions = counts_to_run_ids(counts), seen["at"].to_numpy()
        columns = (
            positions,
            seen["group_size"].to_numpy(),
            _distance_to_next_gap(batch["gaps"], row_indices, positions),
        )
        per_fragment = zip(*(np.split(column, ends) for column in columns))
        is_probe = np.concatenate(
            [
                choose_probes(positions, doc_freqs, rule, to_gap)
                for positions, doc_freqs, to_gap in per_fragment
            ]
        )
        parent_rows = batch.drop_columns(["gaps", "seen"]).take(row_indices)
        names = parent_rows.column_names + seen.column_names
        yield pa.record_batch(parent_rows.columns + seen.columns, names).filter(
            is_probe
        )


def choose_probes(
    positions: np.ndarray,
    doc_freqs: np.ndarray,
    rule: PassageRule,
    to_gap: np.ndarray | int = 0,
) -> np.ndarray:
    """Return a mask of rare shingles at ``positions`` whose removal leaves no dense range.

    A barely dense range needs only one probe, so they are selected a few at a time, each from the
    middle of the longest contiguous run nearby. Ranges that end before the next gap are ignored.
    """
    is_probe = np.zeros(len(positions), bool)
    remaining = np.arange(len(positions))
    to_gap = np.broadcast_to(to_gap, len(positions))
    while len(
        remaining := remaining[
            _in_dense_range(positions[remaining], to_gap[remaining], rule)
        ]
    ):
        rare = remaining[
            doc_freqs[remaining] <= _RARITY_STEP * doc_freqs[remaining].min()
        ]
        run_starts = np.flatnonzero(
            run_start_mask(positions[rare] - np.arange(len(rare)))
        )
        run_lengths = np.diff(run_starts, append=len(rare))
        midpoints = rare[run_starts + run_lengths // 2]
        regions = (positions[midpoints] - positions[midpoints[0]]) // (2 * rule.width)
        order = np.lexsort((-run_lengths, regions))
        is_probe[midpoints[order][run_start_mask(regions[order])]] = True
        remaining = remaining[~is_probe[remaining]]
    return is_probe


def _in_dense_range(
    positions: np.ndarray, to_gap: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Flag positions in a long range that could meet the threshold if a source shared them all.

    A gap in the shared shingles also implies unmatched source shingles that span the edit:
    ``shingle_words - 1`` of them, or ``shingle_words - 2`` if the edit duplicates a word. Gaps
    closer together than that may be a single gap.

    A range must extend at least as far as the ``to_gap`` of its first position.
    """
    index = np.arange(len(positions))
    after_gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    may_duplicate_word = np.diff(positions)[after_gaps - 1] <= rule.shingle_words
    n_spanning = (rule.shingle_words - 1 - may_duplicate_word).clip(min=0)
    gap_penalties = np.zeros(len(positions))
    gap_penalties[after_gaps] = np.minimum(np.diff(after_gaps, prepend=0), n_spanning)
    scores = index - rule.similarity * (positions + gap_penalties.cumsum())
    last = farthest_not_below(scores, 1 - rule.similarity)
    is_candidate = positions[last] - positions >= np.maximum(to_gap, rule.width - 1)
    return np.maximum.accumulate(np.where(is_candidate, last, -1)) >= index

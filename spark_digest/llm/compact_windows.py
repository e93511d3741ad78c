"""Find candidate passages using compact windows (Peng, Wang and Deng, 2023).

For a given hash function, the Cartesian tree of a text has the minimum shingle as its root and the
trees of the left and right sides as its children. All subsequences of a node's subtree that contain
the node have its shingle as their min-hash, so one *compact window* represents them all. Only nodes
whose subtree is wide enough for a passage are kept, about two per passage length.

Windows are shuffled by signature to pair each with the earliest window of its group (the leader),
and then by document, where an interval join finds the spans covered under enough hash functions.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from spark_digest.llm.arrays import run_start_indices, sliding_reduce, run_start_mask
from spark_digest.llm.blocks import TextBlock
from spark_digest.llm.exchange import (
    Exchange,
    ShuffleStep,
    plan_exchange,
    make_records,
    run_exchange,
)
from spark_digest.llm.hashing import combine, mix
from spark_digest.llm.passages import PassageRule, word_codes

_SPAN_FIELDS = [("doc_id", "i8"), ("start", "i4"), ("end", "i4")]
_LOCATION_FIELDS = [
    *_SPAN_FIELDS,
    ("centre", "i4"),
    ("is_periodic", "?"),
    ("hash_no", "i1"),
]
_WINDOW_DTYPE = np.dtype([("key", "i8"), *_LOCATION_FIELDS])
_COLLISION_DTYPE = np.dtype([*_LOCATION_FIELDS, ("source_id", "i8"), ("shift", "i4")])
_CANDIDATE_SPAN_DTYPE = np.dtype(
    [
        *_SPAN_FIELDS,
        ("source_id", "i8"),
        ("source_start", "i4"),
        ("source_end", "i4"),
        ("shift", "i4"),
    ]
)

_BYTES_PER_WORD = 6
_PRUNING_PASSES = 2

Intervals = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_candidate_spans(
    texts: DataFrame, rule: PassageRule, hot_records: int
) -> DataFrame:
    """Find the document spans ``[start, end)`` that share enough min-hashes.

    For a match with a single earlier document, ``source_id`` identifies it and the row includes the
    range to compare against. If ``source_id`` equals ``doc_id``, the min-hashes may be shared with
    any other documents.
    """
    extract = partial(_extract_windows, rule)
    bytes_per_window = _BYTES_PER_WORD * (rule.width + 1) / (2 * rule.n_hashes)
    exchange = plan_exchange(
        texts, extract, _WINDOW_DTYPE, bytes_per_window, hot_records
    )
    by_signature = ShuffleStep(
        exchange.route_by_key, partial(_find_collisions, exchange), _COLLISION_DTYPE
    )
    by_document = ShuffleStep(
        lambda rows: rows["doc_id"],
        partial(_merge_collisions, rule),
        _CANDIDATE_SPAN_DTYPE,
    )
    return run_exchange(exchange, texts, extract, by_signature, by_document)


def find_wide_subtrees(values: np.ndarray, width: int) -> Intervals:
    """Return the root and range of each Cartesian subtree with at least ``width`` values.

    Zero sentinels are expected at both ends and between texts. A subtree is wide enough if and only
    if its root is the minimum of some window. It extends to the nearest smaller values, which are
    also such roots.
    """
    minima = np.pad(sliding_reduce(np.minimum, values, width), width - 1)
    nodes = np.flatnonzero(
        sliding_reduce(np.maximum, minima, width)[: len(values)] == values
    )
    node_values = values[nodes]
    starts = nodes[_nearest_smaller(node_values, -1)] + 1
    ends = nodes[_nearest_smaller(node_values, 1)]
    return nodes[node_values > 0], starts[node_values > 0], ends[node_values > 0]


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Find the index of the nearest smaller value for each nonzero value, by pointer jumping."""
    pointers = np.arange(len(values))
    active = np.flatnonzero(values)
    pointers[active] += direction
    while len(active := active[values[pointers[active]] >= values[active]]):
        pointers[active] = pointers[pointers[active]]
    return pointers


def _extract_windows(rule: PassageRule, block: TextBlock) -> np.ndarray:
    shingles, offsets = rule.shingles(*word_codes(block))
    shingles = np.insert(shingles, offsets, 0)
    sentinel_indices = offsets + np.arange(len(offsets))
    windows = []
    for hash_no, multiplier in enumerate(
        mix(np.arange(1, rule.n_hashes + 1, dtype=np.uint64)) | 1
    ):
        hashes = ((shingles * multiplier) >> 32).astype(np.uint32) | 1
        hashes[sentinel_indices] = 0
        centres, starts, ends = find_wide_subtrees(hashes, rule.width)
        # In periodic text a subtree has many equal roots close together, so deduplicate them.
        is_distinct = run_start_mask(starts, ends) | (
            np.diff(centres, prepend=0) >= rule.width
        )
        centres = centres[is_distinct]
        starts = starts[is_distinct]
        ends = ends[is_distinct]
        doc_indices = np.searchsorted(sentinel_indices, centres) - 1
        doc_starts = sentinel_indices[doc_indices] + 1
        windows.append(
            make_records(
                _WINDOW_DTYPE,
                key=combine(shingles[centres], hash_no),
                doc_id=block.ids[doc_indices],
                start=starts - doc_starts,
                end=ends - doc_starts,
                centre=centres - doc_starts,
                is_periodic=~np.append(is_distinct, True)[1:][is_distinct],
                hash_no=hash_no,
            )
        )
    return np.concatenate(windows)


def _find_collisions(exchange: Exchange, windows: np.ndarray) -> np.ndarray:
    """Pair each window whose signature occurs in multiple documents with its group's leader."""
    with_sampled_leader, sampled_leaders = exchange.after_sampled(windows)
    _, group_ids, counts = np.unique(
        windows["key"], return_inverse=True, return_counts=True
    )
    is_candidate = counts[group_ids] > 1
    is_candidate[with_sampled_leader] = False
    candidates = windows[is_candidate]
    candidates = candidates[
        np.lexsort([candidates[name] for name in ("centre", "doc_id", "key")])
    ]
    leader_indices = run_start_indices(run_start_mask(candidates["key"]))
    is_shared = np.isin(
        leader_indices,
        leader_indices[candidates["doc_id"] != candidates["doc_id"][leader_indices]],
    )
    matched = np.concatenate([windows[with_sampled_leader], candidates[is_shared]])
    local_leaders = candidates[leader_indices[is_shared]]
    leaders = {
        name: np.append(sampled_leaders[name], local_leaders[name])
        for name in ("doc_id", "centre")
    }
    return make_records(
        _COLLISION_DTYPE,
        source_id=leaders["doc_id"],
        shift=leaders["centre"] - matched["centre"],
        **{name: matched[name] for name, _ in _LOCATION_FIELDS},
    )


def _merge_collisions(rule: PassageRule, collisions: np.ndarray) -> np.ndarray:
    is_cross_document = collisions["source_id"] != collisions["doc_id"]
    single_source = _single_source_spans(rule, collisions[is_cross_document])
    # A signature's later windows in the leader's own document are never used as a source either.
    is_follower = is_cross_document | (collisions["shift"] != 0)
    spans = np.concatenate(
        [single_source, _multi_source_spans(rule, collisions, is_follower)]
    )
    return spans[spans["end"] - spans["start"] >= rule.width]


def _single_source_spans(rule: PassageRule, collisions: np.ndarray) -> np.ndarray:
    """Merge each document pair's collisions that lie on roughly the same alignment diagonal."""
    rows = collisions[
        np.lexsort([collisions[name] for name in ("shift", "source_id", "doc_id")])
    ]
    shifts = rows["shift"].astype(np.int64)
    has_shift_gap = np.diff(shifts, prepend=0) > rule.width
    is_group_start = run_start_mask(rows["doc_id"], rows["source_id"]) | has_shift_gap
    diagonals, starts, ends = _matching_spans(rule, np.cumsum(is_group_start) - 1, rows)
    bounds = np.append(np.flatnonzero(is_group_start), len(rows))
    first = bounds[diagonals]
    last = bounds[diagonals + 1] - 1

    # Round source ranges outwards, so a heavily duplicated text has few distinct ranges to fetch.
    low = np.maximum(starts + shifts[first] - rule.width // 2, 0)
    high = np.maximum(ends + shifts[last] + rule.width // 2, low + 4)
    grid_size = 2 ** np.log2((high - low) / 4).astype(np.int64)
    return make_records(
        _CANDIDATE_SPAN_DTYPE,
        doc_id=rows["doc_id"][first],
        start=starts,
        end=ends,
        source_id=rows["source_id"][first],
        source_start=low - low % grid_size,
        source_end=high + -high % grid_size,
        shift=shifts[(first + last) // 2],
    )


def _multi_source_spans(
    rule: PassageRule, collisions: np.ndarray, is_follower: np.ndarray
) -> np.ndarray:
    """Merge each document's shared windows into spans covered by at least one non-leader window."""
    doc_ids, doc_indices = np.unique(collisions["doc_id"], return_inverse=True)
    followers = collisions[is_follower]
    follower_spans = _spans_with_min_coverage(
        doc_indices[is_follower], followers["start"], followers["end"], 1
    )
    combined_spans = map(
        np.concatenate,
        zip(_pruned_matching_spans(rule, doc_indices, collisions), follower_spans),
    )
    doc_indices, starts, ends = _spans_with_min_coverage(*combined_spans, 2)
    doc_ids = doc_ids[doc_indices]
    return make_records(
        _CANDIDATE_SPAN_DTYPE, doc_id=doc_ids, start=starts, end=ends, source_id=doc_ids
    )


def _pruned_matching_spans(
    rule: PassageRule, group_ids: np.ndarray, windows: np.ndarray
) -> Intervals:
    """Run :func:`_matching_spans` after pruning windows not centred in a long enough span.

    A window represents only the subsequences that contain its centre. Windows of common phrases are
    wide, and in a long text they overlap by chance far from their centres.
    """
    for _ in range(_PRUNING_PASSES):
        span_group_ids, starts, ends = _matching_spans(rule, group_ids, windows)
        edges = (
            ((span_group_ids << 32) + [starts, ends])
            .T[ends - starts >= rule.width]
            .ravel()
        )
        in_span = (
            np.searchsorted(edges, (group_ids << 32) + windows["centre"], "right") % 2
            == 1
        )
        keep_mask = in_span | windows["is_periodic"]
        group_ids = group_ids[keep_mask]
        windows = windows[keep_mask]
    return _matching_spans(rule, group_ids, windows)


def _matching_spans(
    rule: PassageRule, group_ids: np.ndarray, windows: np.ndarray
) -> Intervals:
    """Find each group's spans covered by windows of at least ``rule.min_hashes`` hash functions."""
    hash_group_ids = group_ids * rule.n_hashes + windows["hash_no"]
    hash_group_ids, starts, ends = _spans_with_min_coverage(
        hash_group_ids, windows["start"], windows["end"], 1
    )
    return _spans_with_min_coverage(
        hash_group_ids // rule.n_hashes, starts, ends, rule.min_hashes
    )


def _spans_with_min_coverage(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_coverage: int
) -> Intervals:
    """Find each group's maximal spans covered by at least ``min_coverage`` intervals.

    All groups are processed in a single sweep-line pass.
    """
    group_offsets = group_ids << 32
    events = np.sort(
        np.concatenate([(group_offsets + starts) * 2, (group_offsets + ends) * 2 + 1])
    )
    is_covered = np.cumsum(1 - 2 * (events & 1)) >= min_coverage
    edges = events[np.diff(is_covered, prepend=False)] >> 1
    return edges[0::2] >> 32, edges[0::2] & 0xFFFFFFFF, edges[1::2] & 0xFFFFFFFF

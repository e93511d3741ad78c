"""Exact substring deduplication (Lee et al., 2022) using a prefix-free parse of the corpus.

All occurrences of a substring are adjacent in the corpus's suffix order. That order is only needed
to a depth of ``min_bytes`` and can be derived from the suffix orders of the parse and dictionary,
which are much smaller than the corpus for repetitive text. Suffixes that match to this depth start
in phrases with the same closing trigger, so the sort can be partitioned by trigger.

1. **Parse.** A single scan splits all texts into phrases. Parse suffixes are shuffled as
   fingerprints, without their text, and sorted. Equal parse suffixes imply equal corpus suffixes,
   so the first is kept as the representative and the rest are marked as duplicates.
2. **Dictionary.** When distinct parse suffixes share a trigger, the bytes of each are fetched
   once. The suffix arrays of their dictionary and parse are combined into corpus suffix order,
   where the remaining duplicates are adjacent.

Step 1 assumes no collisions on the pair of 64-bit hashes of a parse suffix and its trigger.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_digest.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    slices_by_size,
    run_start_mask,
)
from spark_digest.llm.blocks import TextBlock, binary_array, text_blocks
from spark_digest.llm.documents import (
    deduplicate_by_id,
    select_texts,
    with_findings,
    with_text,
)
from spark_digest.llm.exchange import (
    Exchange,
    ShuffleStep,
    plan_exchange,
    make_records,
    run_exchange,
)
from spark_digest.llm.hashing import hash_spans
from spark_digest.llm.prefix_free import (
    PrefixFreeParser,
    starts_new_prefix,
    suffix_order,
)
from spark_digest.llm.spans import remove_spans, merge_spans, empty_spans
from spark_digest.plans.lineage import Stage, stored

# A parse suffix is a phrase plus enough trailing bytes to compare each suffix in it to full depth.
_SUFFIX_FIELDS = [
    ("key", "i8"),
    ("doc_id", "i8"),
    ("start", "i4"),
    ("length", "i4"),
    ("is_repeat", "?"),
]
_PARSE_SUFFIX_DTYPE = np.dtype([*_SUFFIX_FIELDS, ("fingerprint", "i8")])
_CANDIDATE_DTYPE = np.dtype([*_SUFFIX_FIELDS, ("is_hot", "?")])
_FRAGMENT_SCHEMA = "key bigint, doc_id bigint, start int, text binary"

_SUFFIX_BATCH_SIZE = 100_000


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, hot_key_threshold: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller ID, or at a lower offset in the same document.
    Substrings never cross documents, may overlap, and are matched against the original input.
    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, which may
    contain partial multi-byte characters. To limit skew, triggers with more than about
    ``hot_key_threshold`` occurrences are distributed across tasks.

    Null texts are treated as empty, short texts are unchanged, and long texts are searched in full.
    Rows with a null ID are dropped, the rest are deduplicated by ID, and extra columns are ignored.
    Empty input returns no rows.
    """
    texts = select_texts(deduplicate_by_id(documents))
    duplicate_spans = _find_duplicate_spans(
        texts, PrefixFreeParser(min_bytes), hot_key_threshold
    )
    spans = F.coalesce("spans", empty_spans())
    return with_findings(texts, duplicate_spans).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        remove_spans(F.col("text").cast("binary"), spans).alias("kept"),
    )


def _find_duplicate_spans(
    texts: DataFrame, parser: PrefixFreeParser, hot_key_threshold: int
) -> DataFrame:
    parse = partial(_extract_parse_suffixes, parser)
    exchange = plan_exchange(
        texts, parse, _PARSE_SUFFIX_DTYPE, parser.mean_gap, hot_key_threshold
    )
    sort_step = ShuffleStep(
        partial(_partition_suffixes, exchange),
        partial(_find_candidate_suffixes, exchange),
        _CANDIDATE_DTYPE,
    )
    with Stage.write(run_exchange(exchange, texts, parse, sort_step)) as candidates:
        full_matches = candidates.rows.filter("is_repeat").select(
            "doc_id", "start", "length"
        )
        fetch_requests = (
            candidates.rows.filter(~F.col("is_repeat"))
            .groupBy("doc_id")
            .agg(
                F.collect_list(F.struct("key", "start", "length", "is_hot")).alias(
                    "wanted"
                )
            )
        )
        partial_matches = (
            with_text(fetch_requests, texts)
            .mapInArrow(partial(_fetch_fragments, parser.depth), _FRAGMENT_SCHEMA)
            .withColumn("bucket", F.pmod("key", F.lit(exchange.n_buckets)))
            .groupBy("bucket")
            .applyInArrow(
                lambda rows: _find_bucket_duplicates(parser, rows), full_matches.schema
            )
        )
        duplicates = full_matches.union(partial_matches)
        return stored(
            merge_spans(duplicates.withColumn("end", F.col("start") + F.col("length")))
        )


def _extract_parse_suffixes(parser: PrefixFreeParser, block: TextBlock) -> np.ndarray:
    starts, ends, row_idx = parser.phrases(block.data, block.offsets)
    in_bounds = starts + parser.depth <= block.offsets[row_idx + 1]
    starts = starts[in_bounds]
    triggers = ends[in_bounds] - parser.width
    row_idx = row_idx[in_bounds]
    suffix_ends = np.minimum(triggers + parser.depth, block.offsets[row_idx + 1])
    return make_records(
        _PARSE_SUFFIX_DTYPE,
        key=hash_spans(block.data, triggers, triggers + parser.width),
        doc_id=block.ids[row_idx],
        start=starts - block.offsets[row_idx],
        length=suffix_ends - starts,
        fingerprint=hash_spans(block.data, starts, suffix_ends),
    )


def _argsort_parse_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the parse suffixes, and a duplicate mask in sorted order."""
    order = np.lexsort(
        [suffixes[name] for name in ("start", "doc_id", "fingerprint", "key")]
    )
    return order, ~run_start_mask(
        suffixes["key"][order], suffixes["fingerprint"][order]
    )


def _partition_suffixes(exchange: Exchange, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's partition key: its trigger hash, or its fingerprint for hot triggers.

    Hot suffixes duplicated within the task are flagged in place. They need no further comparison,
    so their keys are salted with the document ID.
    """
    partition_keys = suffixes["key"].copy()
    hot_idx, _ = exchange.find_hot(suffixes)
    order, is_duplicate = _argsort_parse_suffixes(suffixes[hot_idx])
    hot_idx = hot_idx[order]
    suffixes["is_repeat"][hot_idx] = is_duplicate
    partition_keys[hot_idx] = (
        suffixes["fingerprint"][hot_idx] + is_duplicate * suffixes["doc_id"][hot_idx]
    )
    return partition_keys


def _find_candidate_suffixes(exchange: Exchange, suffixes: np.ndarray) -> np.ndarray:
    """Return duplicate parse suffixes and the representatives that need a byte-level comparison.

    A representative is included if its trigger is hot or has multiple distinct suffixes.
    """
    _, trigger_idx, counts = np.unique(
        suffixes["key"], return_inverse=True, return_counts=True
    )
    is_hot = np.zeros(len(suffixes), bool)
    is_hot[exchange.find_hot(suffixes)[0]] = True
    shared_idx = np.flatnonzero(is_hot | (counts[trigger_idx] > 1))
    order, is_duplicate = _argsort_parse_suffixes(suffixes[shared_idx])
    suffixes, trigger_idx, is_hot = (
        array[shared_idx[order]] for array in (suffixes, trigger_idx, is_hot)
    )

    candidates = make_records(
        _CANDIDATE_DTYPE,
        is_hot=is_hot,
        **{name: suffixes[name] for name, _ in _SUFFIX_FIELDS},
    )
    candidates["is_repeat"] |= is_duplicate
    n_distinct = np.bincount(trigger_idx[~is_duplicate], minlength=len(counts))
    return candidates[candidates["is_repeat"] | is_hot | (n_distinct[trigger_idx] > 1)]


def _fetch_fragments(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of the requested parse suffixes, keyed to co-locate matching substrings."""
    for block in text_blocks(batches):
        requests = block.rows["wanted"]
        keys, starts, lengths, is_hot = map(np.asarray, requests.flatten().flatten())
        row_idx = counts_to_run_ids(requests.value_lengths().to_numpy())
        yield _build_fragment_batch(
            block, *(column[~is_hot] for column in (keys, row_idx, starts, lengths))
        )
        if is_hot.any():
            counts = lengths[is_hot] - depth + 1
            locations = row_idx[is_hot].repeat(counts), concat_ranges(
                starts[is_hot], counts
            )
            yield _split_hot_fragments(block, *locations, depth)


def _build_fragment_batch(
    block: TextBlock,
    keys: np.ndarray,
    row_idx: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    content = block.data[concat_ranges(block.offsets[row_idx] + starts, lengths)]
    columns = {
        "key": keys,
        "doc_id": block.ids[row_idx],
        "start": starts.astype(np.int32),
    }
    return pa.record_batch(
        columns | {"text": binary_array(content, counts_to_offsets(lengths))}
    )


def _split_hot_fragments(
    block: TextBlock, row_idx: np.ndarray, starts: np.ndarray, depth: int
) -> pa.RecordBatch:
    """Split hot-trigger fragments into ``depth``-byte substrings, each keyed by its content hash.

    Duplicates within the block are already resolved, so they get empty text and a salted key.
    """
    order = np.lexsort((starts, block.ids[row_idx]))
    row_idx, starts = row_idx[order], starts[order]
    content = block.data.tobytes()
    positions = block.offsets[row_idx] + starts
    first_seen: dict[bytes, int] = {}
    is_first = positions == [
        first_seen.setdefault(content[i : i + depth], i) for i in positions.tolist()
    ]
    keys = hash_spans(block.data, positions, positions + depth).view(np.int64)
    return _build_fragment_batch(
        block, keys + ~is_first * block.ids[row_idx], row_idx, starts, is_first * depth
    )


def _find_bucket_duplicates(parser: PrefixFreeParser, fragments: pa.Table) -> pa.Table:
    """Find duplicate spans in a bucket's fragments, suffix-sorting one batch of keys at a time."""
    [rows] = fragments.sort_by("key").combine_chunks().to_batches()
    bucket = TextBlock.of(rows)
    key_starts = np.append(
        np.flatnonzero(run_start_mask(rows["key"].to_numpy())), len(rows)
    )
    slices = slices_by_size(key_starts, int(_SUFFIX_BATCH_SIZE / parser.mean_gap))
    blocks = (bucket.slice(key_starts[start], key_starts[end]) for start, end in slices)
    return pa.concat_tables(
        _find_fragment_duplicates(parser, block) for block in blocks
    )


def _find_fragment_duplicates(
    parser: PrefixFreeParser, fragments: TextBlock
) -> pa.Table:
    """Return a span for each run of substrings that also occur earlier, found by suffix sorting."""
    doc_ids = fragments.ids
    starts = fragments.rows["start"].to_numpy()
    lengths = np.diff(fragments.offsets)
    counts = np.maximum(lengths - parser.depth + 1, 1)
    row_idx = counts_to_run_ids(counts)
    doc_offsets = concat_ranges(starts, counts)
    is_duplicate = lengths[row_idx] == 0

    if not is_duplicate.all():
        unresolved = np.flatnonzero(~is_duplicate)
        positions = concat_ranges(fragments.offsets[:-1], counts)[unresolved]
        order = suffix_order(parser, fragments.data, fragments.offsets, positions)
        is_new_prefix = starts_new_prefix(
            fragments.data, positions[order], parser.depth
        )
        corpus_pos = (
            (np.unique(doc_ids, return_inverse=True)[1][row_idx] << 32) + doc_offsets
        )[unresolved[order]]
        earliest = np.minimum.reduceat(corpus_pos, np.flatnonzero(is_new_prefix))
        is_duplicate[unresolved[order]] = (
            corpus_pos > earliest[np.cumsum(is_new_prefix) - 1]
        )

    run_starts = np.flatnonzero(run_start_mask(row_idx, is_duplicate))
    span_lengths = (
        np.diff(run_starts, append=len(row_idx))[is_duplicate[run_starts]]
        + parser.depth
        - 1
    )
    run_starts = run_starts[is_duplicate[run_starts]]
    spans = {
        "start": doc_offsets[run_starts].astype(np.int32),
        "length": span_lengths.astype(np.int32),
    }
    return pa.table({"doc_id": doc_ids[row_idx[run_starts]]} | spans)

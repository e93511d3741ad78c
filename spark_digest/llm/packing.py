"""Pack training sequences with bounded-space online best-fit (Csirik and Johnson, 2001).

Each token chunk (a ``piece``) goes into the open sequence where it leaves the least free space. The
number of open sequences is capped; when another is needed, the fullest is permanently closed.

Chunks are hash-partitioned into fixed-size lanes that are packed independently, so memory use and
packing efficiency do not depend on corpus size. Each lane is processed in batches (waves) sorted by
descending length, so short chunks fill the gaps left by long ones while those sequences are open.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_digest.llm.tokenizing import tokenize_into_chunks
from spark_digest.plans.lineage import Stage
from spark_digest.plans.partitioning import shuffle_join

_PIECE_KEY = ("doc_id", "piece")
_PLACEMENT_SCHEMA = "doc_id bigint, piece int, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackingOptions:
    """Limits of ``capacity`` tokens per sequence and about ``lane_pieces`` chunks per lane."""

    capacity: int = 4096
    open_bins: int = 4096
    lane_pieces: int = 32_768

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.lane_pieces) < 1:
            raise ValueError("capacity, open_bins and lane_pieces must be positive")


def pack_documents(
    documents: DataFrame,
    tokenizer_json: bytes,
    eos_id: int,
    options: PackingOptions = PackingOptions(),
) -> DataFrame:
    """Chunk documents with :func:`tokenize_into_chunks` and pack them with :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_into_chunks(documents, tokenizer_json, options.capacity, eos_id),
        options,
    )


def pack_pieces(
    chunks: DataFrame, options: PackingOptions = PackingOptions()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, with no gaps between chunks.

    Chunks are keyed by ``doc_id`` and ``piece``, and ``length`` must not exceed the capacity. Only
    these three input columns are passed to the packer. The result depends on the chunks and
    options, not on the cluster or row order. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all others are preserved. Empty input returns no rows.
    """
    stage = Stage.write(chunks.drop("sequence_id", "offset"), longest=F.max("length"))
    if (stage.totals["longest"] or 0) > options.capacity:
        raise ValueError(f"A piece is longer than the capacity of {options.capacity}")
    n_lanes = stage.n_rows // options.lane_pieces + 1
    n_waves = stage.n_rows // (n_lanes * options.open_bins) + 1
    bucket = F.pmod(F.xxhash64(*_PIECE_KEY), F.lit(n_lanes * n_waves))
    bucketed = stage.rows.select(
        F.col("doc_id").cast("bigint"),
        F.col("piece").cast("int"),
        "length",
        (bucket % n_lanes).alias("lane"),
        F.floor(bucket / n_lanes).alias("wave"),
    )

    def pack_lane(key: tuple, table: pa.Table) -> pa.Table:
        sort_keys = [("wave", "ascending"), ("length", "descending")]
        table = table.sort_by(sort_keys + [(name, "ascending") for name in _PIECE_KEY])
        assignments = best_fit(
            table["length"].to_pylist(), options.capacity, options.open_bins
        )
        bin_ids, offsets = np.array(list(assignments), np.int64).T
        placement_cols = {
            "sequence_id": (key[0].as_py() << 32) + bin_ids,
            "offset": offsets,
        }
        return pa.table({name: table[name] for name in _PIECE_KEY} | placement_cols)

    placements = bucketed.groupBy("lane").applyInArrow(pack_lane, _PLACEMENT_SCHEMA)
    return shuffle_join(stage.rows, placements, _PIECE_KEY)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, ordered ``pieces`` and ``ids``.

    Each element of ``pieces`` has ``offset``, ``doc_id`` and ``piece`` to build attention masks.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", *_PIECE_KEY, "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def best_fit(
    lengths: Iterable[int], capacity: int, max_open_bins: int
) -> Iterator[tuple[int, int]]:
    """Run online best-fit bin packing, yielding ``(bin_id, offset)`` for each item in order.

    Bit f of the bitset is set if an open bin has exactly f units free. The best fit is the lowest
    set bit at or above the item's length, and the fullest bin is the lowest set bit overall.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    bitset = n_bins = 0

    def pop_best_fit(min_space: int) -> tuple[int, int]:
        nonlocal bitset
        candidate_bits = bitset >> min_space
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        if len(bins_by_free_space[free_space]) == 1:
            bitset ^= 1 << free_space
        return bins_by_free_space[free_space].pop(), free_space

    for length in lengths:
        if bitset >> length:
            bin_id, free_space = pop_best_fit(length)
        else:
            if n_bins >= max_open_bins:
                pop_best_fit(0)
            bin_id, free_space, n_bins = n_bins, capacity, n_bins + 1
        yield bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        bitset |= 1 << (free_space - length)

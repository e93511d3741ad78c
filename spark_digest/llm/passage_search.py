"""Exhaustive search for the few candidate spans that did not match their group leader.

Comparing each window with its group leader resolves all copies in linear time. However, two members
may be similar to each other but not to the leader, e.g. when both fill in a template the same way,
or one is an edit of an edit. Such pairs are found here using the probes from :mod:`prefix_filter`.

A lookup starts with a small sample of a probe's occurrences and grows it each round, until no more
words could be covered by a passage or all occurrences have been tried. Only the first sample is
joined pairwise; larger samples are searched in blocks (:mod:`passage_tiles`).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.llm.blocks import text_blocks
from spark_digest.llm.documents import split_by_bitmap
from spark_digest.llm.passage_tiles import search_tiles
from spark_digest.llm.passages import PassageRule, drop_nested_passages, verify
from spark_digest.llm.prefix_filter import dense_shingles, probe_batches
from spark_digest.llm.spans import gaps_between, merge_spans
from spark_digest.plans.lineage import Stage, stored
from spark_digest.plans.lookups import Lookup
from spark_digest.plans.partitioning import shuffle_join

_INITIAL_CANDIDATE_LIMIT = 8
_CANDIDATE_GROWTH_FACTOR = 32

# The bitmap used to filter shingles has 2 ** 20 64-bit words (8 MB).
_BITMAP_BITS = 20

_FRAGMENT_KEY = ["doc_id", "start", "end"]
_LOOKUP_KEY = [*_FRAGMENT_KEY, "key"]
_SOURCE_KEY = ["source_id", "source_start", "source_end"]
_OCCURRENCE_SCHEMA = "doc_id bigint, start int, end int, at int, key bigint"
_PROBE_SCHEMA = f"{_OCCURRENCE_SCHEMA}, group_size bigint"


def search_fragments(
    fragments: DataFrame, passages: DataFrame, rule: PassageRule, hot_records: int
) -> DataFrame:
    """Extend ``passages`` with matches against earlier fragments that cover additional words."""
    with Stage.write(
        _deduplicate_resolved_fragments(fragments, passages, rule)
    ) as deduplicated:
        fragments, limit = deduplicated.rows, _INITIAL_CANDIDATE_LIMIT
        waiting = Stage.write(_with_dense_shingles(fragments, rule, hot_records))
        with Stage.write(
            _find_seen_occurrences(waiting.rows, fragments, rule)
        ) as occurrences:
            exhausted = occurrences.rows.select(*_LOOKUP_KEY).limit(0)
            while waiting.n_rows:
                selected_probes = waiting.rows.mapInArrow(
                    partial(probe_batches, rule), _PROBE_SCHEMA
                )
                with waiting, Stage.write(selected_probes) as probes:
                    if not probes.n_rows:
                        break
                    # Skip lookups that have already tried all their occurrences.
                    active_probes = shuffle_join(
                        probes.rows, exhausted, _LOOKUP_KEY, "anti"
                    )
                    inputs = active_probes, occurrences.rows, waiting.rows, fragments
                    with Stage.build(
                        partial(_search_candidates, *inputs, limit, rule)
                    ) as matches:
                        passages = passages.union(
                            stored(drop_nested_passages(matches.rows))
                        )
                    finished = probes.rows.filter(F.col("group_size") <= limit).select(
                        *_LOOKUP_KEY
                    )
                    exhausted = exhausted.union(stored(finished))
                    unfinished = probes.rows.filter(F.col("group_size") > limit)
                    remaining = shuffle_join(
                        waiting.rows, unfinished, _FRAGMENT_KEY, "semi"
                    )
                    waiting, limit = (
                        Stage.write(_unresolved_fragments(remaining, passages, rule)),
                        _CANDIDATE_GROWTH_FACTOR * limit,
                    )
    return passages


def _with_gaps(df: DataFrame, passages: DataFrame, rule: PassageRule) -> DataFrame:
    """Add each fragment's ``gaps``: the ranges of shingles with a word that no passage covers."""
    overlap = rule.shingle_words - 1

    def to_shingle_range(gap: Column) -> Column:
        start = F.greatest(gap.start - overlap, "start")
        end = F.least(gap.end, "end")
        return F.struct(start.alias("start"), end.alias("end"))

    covered_spans = merge_spans(passages.withColumn("end", F.col("end") + overlap))
    gaps = gaps_between(F.col("spans"), F.col("start"), F.col("end") + overlap)
    joined = shuffle_join(df, covered_spans, how="left")
    return joined.withColumn("gaps", F.transform(gaps, to_shingle_range)).drop("spans")


def _deduplicate_resolved_fragments(
    fragments: DataFrame, passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Add ``gaps`` and deduplicate the fragments that have none by text.

    A fragment without gaps can only act as a source, so its earliest copy is sufficient.
    """
    hashed = _with_gaps(
        fragments.withColumn("text", F.xxhash64("text")), passages, rule
    )
    key_and_gaps = F.struct(*_FRAGMENT_KEY, "gaps")
    grouped = hashed.groupBy(
        "text", F.when(F.size("gaps") > 0, F.struct("doc_id", "start"))
    )
    earliest = grouped.agg(F.min(key_and_gaps).alias("first")).select("first.*")
    return shuffle_join(fragments, earliest, _FRAGMENT_KEY)


def _with_dense_shingles(
    fragments: DataFrame, rule: PassageRule, hot_records: int
) -> DataFrame:
    seen = F.sort_array(F.collect_list(F.struct("at", "key", "group_size"))).alias(
        "seen"
    )
    shingle_lists = (
        dense_shingles(fragments, rule, hot_records)
        .groupBy("doc_id", "start")
        .agg(seen)
    )
    return shuffle_join(
        fragments.select(*_FRAGMENT_KEY, "gaps"), shingle_lists, ["doc_id", "start"]
    )


def _unresolved_fragments(
    fragments: DataFrame, passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Recompute ``gaps`` from ``passages`` and return the fragments that still have any."""
    return _with_gaps(fragments.drop("gaps"), passages, rule).filter(F.size("gaps") > 0)


def _find_seen_occurrences(
    waiting: DataFrame, fragments: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find all occurrences of the ``seen`` shingles. Bitmap collisions may add false positives."""
    word_index = F.shiftrightunsigned("key", 64 - _BITMAP_BITS)
    bit_mask = F.expr("shiftleft(1L, int(key & 63))")
    keys = waiting.select(F.explode("seen.key").alias("key"))
    bitmap = np.zeros(2**_BITMAP_BITS, np.int64)
    bitmap.put(*keys.groupBy(word_index).agg(F.bit_or(bit_mask)).toArrow().columns)
    broadcast_bitmap = waiting.sparkSession.sparkContext.broadcast(
        bitmap.view(np.uint64)
    )

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, offsets = rule.fragment_shingles(block)
            bits = broadcast_bitmap.value[shingles >> (64 - _BITMAP_BITS)] >> (
                shingles & 63
            )
            hits = np.flatnonzero(bits & 1)
            row_indices = np.searchsorted(offsets, hits, "right") - 1
            rows = block.rows.select(_FRAGMENT_KEY).take(row_indices)
            positions = (rows["start"].to_numpy() + hits - offsets[row_indices]).astype(
                np.int32
            )
            columns = [*rows.columns, positions, shingles[hits].view(np.int64)]
            yield pa.record_batch(columns, [*_FRAGMENT_KEY, "at", "key"])

    return fragments.drop("gaps").mapInArrow(find_occurrences, _OCCURRENCE_SCHEMA)


def _search_candidates(
    probes: DataFrame,
    occurrences: DataFrame,
    waiting: DataFrame,
    fragments: DataFrame,
    limit: int,
    rule: PassageRule,
) -> DataFrame:
    """Sample about ``limit`` fragments sharing each probe and match against the earlier ones."""
    sizes = Lookup.measured(
        probes.groupBy("key").agg(F.min("group_size").alias("size")), ["key"]
    )
    # Sample by document hash so that lookups for different shingles try the same candidates.
    sample_value = F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) / 2**32
    candidates = sizes.join_to(occurrences).filter(sample_value * F.col("size") < limit)
    if limit > _INITIAL_CANDIDATE_LIMIT:
        return search_tiles(
            _deduplicate_occurrences(probes), candidates, waiting, fragments, rule
        )
    return _verify_pairs(
        stored(
            _build_candidate_pairs(
                _deduplicate_occurrences(probes), _deduplicate_occurrences(candidates)
            )
        ),
        fragments,
        rule,
    )


def _deduplicate_occurrences(df: DataFrame) -> DataFrame:
    # A later join on the key reshuffles these groups, which lets it split a skewed shingle key.
    return df.groupBy(*_FRAGMENT_KEY, "key").agg(F.min("at").alias("at"))


def _build_candidate_pairs(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        shuffle_join(probes, candidates.toDF(*_SOURCE_KEY, "key", "source_at"), ["key"])
        .filter(F.col("source_id") < F.col("doc_id"))
        .groupBy(*_FRAGMENT_KEY, *_SOURCE_KEY)
        .agg(F.min(F.col("source_at") - F.col("at")).alias("shift"))
    )


def _verify_pairs(
    pairs: DataFrame, fragments: DataFrame, rule: PassageRule
) -> DataFrame:
    queries, _ = split_by_bitmap(fragments.drop("gaps"), pairs)
    sources, _ = split_by_bitmap(
        fragments, pairs.select(F.col("source_id").alias("doc_id"))
    )
    return verify(shuffle_join(queries, pairs, _FRAGMENT_KEY), sources, rule)

"""Find pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

The traversal visits pairs of nodes at the same depth and expands each into four child pairs.
Taking different branches uses one bit of the distance budget, and pairs that exceed the budget are
pruned along with their subtrees.

Spark traverses the upper levels. Each row holds a fingerprint and ``flips``, the XOR mask between
its node and the paired node. Small node pairs are joined locally in a task, while oversized ones
are expanded further in Spark, so each task processes a bounded part of the trie.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_digest.llm.arrays import slices_by_size
from spark_digest.plans.lineage import Stage, stored
from spark_digest.plans.partitioning import partition_count

FINGERPRINT_BITS = 64
FINGERPRINTS_PER_TASK = 65_536

_LEVELS_PER_STEP = 4
_MAX_FRONTIER_SIZE = 32_768
_NODE_PAIR_KEY = ["flips", "lower"]


def find_pairs_within_distance(
    fingerprints: DataFrame,
    max_distance: int,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return all pairs (``one``, ``other``) of distinct fingerprints within ``max_distance`` bits.

    The input must have a bigint ``fingerprint`` column. Values are deduplicated first, so the
    number of pairs per value is bounded by the size of its Hamming ball.
    """
    if max_distance < 0 or fingerprints_per_task < 2:
        raise ValueError(
            "max_distance must be 0 or more, and task_fingerprints 2 or more"
        )
    leaves = Stage.write(fingerprints.select("fingerprint").distinct())
    frontier = leaves.rows.withColumn("flips", F.lit(0).cast("bigint"))
    depth = 0
    results = []
    # Skip counting at shallower depths, where even a balanced trie has oversized node pairs.
    min_depth = math.log2(max(1, 2 * leaves.n_rows / fingerprints_per_task))
    while True:
        depth += _LEVELS_PER_STEP
        frontier = _expand_node_pairs(frontier, depth, max_distance)
        if depth < min_depth:
            continue
        sizes = frontier.groupBy(*_NODE_PAIR_KEY).count()
        oversized = Stage.write(
            sizes.filter(F.col("count") > fingerprints_per_task).select(*_NODE_PAIR_KEY)
        )
        results.append(
            _join_subtrees_locally(
                frontier.join(oversized.rows, _NODE_PAIR_KEY, "anti"),
                depth,
                max_distance,
            )
        )
        if not oversized.n_rows:
            return reduce(DataFrame.union, results)
        frontier = stored(frontier.join(oversized.rows, _NODE_PAIR_KEY, "semi"))


def _expand_node_pairs(frontier: DataFrame, depth: int, budget: int) -> DataFrame:
    """Expand each node pair into its descendant pairs at ``depth`` within the distance budget."""
    shift = FINGERPRINT_BITS - depth
    branches = F.sequence(F.lit(0).cast("bigint"), F.lit(2**_LEVELS_PER_STEP - 1))
    flips = F.col("flips").bitwiseOR(F.shiftleft("branch", shift))
    prefix = F.shiftrightunsigned("fingerprint", shift)
    other_prefix = prefix.bitwiseXOR(F.shiftrightunsigned("flips", shift))
    return (
        frontier.select("fingerprint", "flips", F.explode(branches).alias("branch"))
        .select("fingerprint", flips.alias("flips"))
        .filter(F.bit_count("flips") <= budget)
        .withColumns(
            {"lower": F.least(prefix, other_prefix), "in_lower": prefix <= other_prefix}
        )
    )


def _join_subtrees_locally(frontier: DataFrame, depth: int, budget: int) -> DataFrame:
    lower, upper = (
        F.sort_array(F.collect_list(F.when(side, F.col("fingerprint"))))
        for side in (F.col("in_lower"), ~F.col("in_lower"))
    )
    pairs = (
        frontier.repartition(partition_count(frontier.sparkSession), *_NODE_PAIR_KEY)
        .groupBy(*_NODE_PAIR_KEY)
        .agg(
            F.concat(lower, upper).alias("leaves"),
            F.count_if("in_lower").alias("n_lower"),
        )
        .select("leaves", "n_lower", F.bit_count("flips").alias("errors"))
    )
    return pairs.mapInArrow(
        partial(_traverse_batches, depth, budget), "one bigint, other bigint"
    )


def _traverse_batches(
    depth: int, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch["leaves"].offsets.to_numpy()
        for start, end in slices_by_size(offsets, FINGERPRINTS_PER_TASK):
            chunk = batch.slice(start, end - start)
            leaves = chunk["leaves"].flatten().to_numpy()
            distances = chunk["errors"].to_numpy()
            bounds = offsets[start : end + 1] - offsets[start]
            low = bounds[:-1]
            middle = bounds[:-1] + chunk["n_lower"].to_numpy()
            high = bounds[1:]
            pairs = np.stack(
                [low, middle, np.where(distances == 0, low, middle), high, distances]
            )
            for left, right in _traverse_node_pairs(
                leaves.view(np.uint64), pairs.astype(np.int32), depth, budget
            ):
                yield pa.record_batch({"one": leaves[left], "other": leaves[right]})


def _traverse_node_pairs(
    leaves: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs and yield the indices of leaf pairs within the distance budget.

    A node is a range of sorted leaves. Each column of ``pairs`` holds two ranges and the Hamming
    distance between their prefixes.
    """
    zeros_before = np.zeros((FINGERPRINT_BITS, len(leaves) + 1), np.int32)
    for level in range(depth, FINGERPRINT_BITS):
        zeros_before[level, 1:] = np.cumsum(
            ((leaves >> (FINGERPRINT_BITS - 1 - level)) & 1) == 0
        )
    stack = [(depth, pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])])]
    while stack:
        level, pairs = stack.pop()
        # Single-leaf nodes cannot branch further, so compare their fingerprints directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0][is_leaf_pair]
        right = pairs[2][is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(leaves[left] ^ leaves[right]) <= budget
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            children = _child_pairs(
                pairs.compress(~is_leaf_pair, axis=1), zeros_before[level], budget
            )
            for start in range(0, children.shape[1], _MAX_FRONTIER_SIZE):
                stack.append(
                    (level + 1, children[:, start : start + _MAX_FRONTIER_SIZE])
                )


def _child_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, budget: int
) -> np.ndarray:
    low, high, other_low, other_high, distances = pairs
    middle = low + zeros_before[high] - zeros_before[low]
    other_middle = other_low + zeros_before[other_high] - zeros_before[other_low]
    # A self-pair yields both (0, 1) and (1, 0) children, so push the duplicate over budget.
    mirrored_distances = np.where(low == other_low, budget, distances) + 1
    children = np.hstack(
        [
            [low, middle, other_low, other_middle, distances],
            [middle, high, other_middle, other_high, distances],
            [low, middle, other_middle, other_high, distances + 1],
            [middle, high, other_low, other_middle, mirrored_distances],
        ]
    )
    is_nonempty = (children[0] < children[1]) & (children[2] < children[3])
    return children.compress(is_nonempty & (children[4] <= budget), axis=1)

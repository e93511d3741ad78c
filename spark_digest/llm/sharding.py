"""Size-balanced range sharding from sampled split points, using only built-in Spark functions.

The key space starts as a single range. Each oversized range is sampled with probability
proportional to record size and split at the sample's quantiles. The subranges are measured exactly
and split again if needed. Once every range is a small fraction of a shard, consecutive ranges are
assigned to shards by cumulative size.

The number of ranges, which bounds the data that is broadcast or sorted in a single task, is a small
multiple of ``max(n_shards / tolerance, shuffle partitions)``, regardless of the record count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spark_digest.llm.documents import deduplicate_by_id
from spark_digest.plans.lineage import Stage, stored
from spark_digest.plans.partitioning import partition_count

# Maximum number of subranges per range in one pass, and the sample size per subrange.
_FAN_OUT = 128
_SAMPLES_PER_PART = 32


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, with contiguous slots within each shard.

    Shards and slots are ordered by ``key``, which can be any short sortable value, then by
    ``doc_id``. A shard's total ``size`` deviates from the mean by at most ``tolerance`` times the
    mean plus the largest record size. Records with the same key stay in one shard, unless their
    combined size could violate this bound.

    Null keys sort first, and sizes that are null or below 1 are treated as 1. Rows with a null ID
    are dropped and the rest are deduplicated by ID. Existing ``shard`` and ``slot`` columns are
    overwritten, and all others are preserved. Empty input returns no rows, and some shards are
    empty if there are very few records.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("n_shards and tolerance must be positive")
    records = deduplicate_by_id(records)
    rows = records.select(
        F.struct("*").alias("record"),
        F.struct(key.alias("key"), "doc_id").alias("place"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
        F.array().cast("array<int>").alias("range"),
    )
    keys = Stage.write(rows.drop("record"), size=F.sum("size"))
    total_size = keys.totals["size"] or 1
    size_limit = total_size / max(
        n_shards / tolerance, partition_count(records.sparkSession)
    )
    levels, ranges = _split_oversized_ranges(keys.rows, size_limit)
    keys.discard()

    shards = _assign_ranges_to_shards(ranges, n_shards, total_size)
    assigned = reduce(_split_ranges, levels, rows).join(F.broadcast(shards), "range")
    slot = F.col("first_slot") + F.row_number().over(_range_window()) - 1
    record = F.col("record").withField("shard", F.col("shard")).withField("slot", slot)
    return assigned.select(record.alias("record")).select("record.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard.

    A shard can be written by multiple tasks. Reading its files in name order gives ascending slots.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _split_oversized_ranges(
    keys: DataFrame, size_limit: float
) -> tuple[list[DataFrame], DataFrame]:
    """Split until no range is oversized. Return per-pass split points and final range stats."""
    is_oversized = F.col("range_size") - F.col("largest") > size_limit
    levels = []
    while True:
        range_stats = keys.groupBy("range").agg(
            F.sum("size").alias("range_size"),
            F.max("size").alias("largest"),
            F.count("*").alias("n_records"),
        )
        ranges = Stage.write(range_stats, n_overfull=F.count_if(is_oversized))
        if not ranges.totals["n_overfull"]:
            return levels, ranges.rows
        levels.append(
            stored(
                _sample_split_points(
                    keys, ranges.rows.filter(is_oversized), size_limit, len(levels)
                )
            )
        )
        ranges.discard()
        keys = _split_ranges(keys, levels[-1])


def _sample_split_points(
    keys: DataFrame, oversized_ranges: DataFrame, size_limit: float, seed: int
) -> DataFrame:
    """Return the sorted split points (subrange lower bounds) for each oversized range."""
    subrange_size = F.greatest(F.col("range_size") / _FAN_OUT, F.lit(size_limit / 3))
    targets = oversized_ranges.select("range", subrange_size.alias("part_size"))

    # Sample by hash so the result is deterministic across task retries.
    uniform = F.pmod(F.xxhash64(F.lit(seed), "place.doc_id"), F.lit(2**32)) / 2**32
    size_per_sample = F.col("part_size") / _SAMPLES_PER_PART
    sample = keys.join(F.broadcast(targets), "range").filter(
        uniform * size_per_sample < F.col("size")
    )
    sample = sample.withColumn(
        "weight", F.greatest("size", size_per_sample)
    ).repartition("range")

    # A split point with a null ID sorts before all records with its key, which keeps them together.
    key_weight = F.sum("weight").over(Window.partitionBy("range", "place.key"))
    split_doc_id = F.when(key_weight > 2 * F.col("part_size"), F.col("place.doc_id"))
    candidates = (
        sample.withColumn("place", F.col("place").withField("doc_id", split_doc_id))
        .groupBy("range", "part_size", "place")
        .agg(F.sum("weight").alias("weight"))
    )
    midpoint = F.sum("weight").over(_range_window()) - F.col("weight") / 2
    return (
        candidates.withColumn("quantile", F.floor(midpoint / F.col("part_size")))
        .groupBy("range", "quantile")
        .agg(F.min("place").alias("place"))
        .groupBy("range")
        .agg(F.sort_array(F.collect_list("place")).alias("splitters"))
    )


def _range_window() -> WindowSpec:
    return Window.partitionBy("range").orderBy("place")


def _split_ranges(rows: DataFrame, splitters: DataFrame) -> DataFrame:
    """Assign rows to subranges. Each range is identified by its path from the root range."""
    lower_bounds = F.filter("splitters", lambda splitter: splitter <= F.col("place"))
    path = F.array_append("range", F.zeroifnull(F.array_size(lower_bounds)))
    joined = rows.join(F.broadcast(splitters), "range", "left")
    return joined.withColumn("range", path).drop("splitters")


def _assign_ranges_to_shards(
    ranges: DataFrame, n_shards: int, total_size: int
) -> DataFrame:
    """Assign each range to the shard that contains its midpoint by cumulative size."""
    midpoint = (
        F.sum("range_size").over(Window.orderBy("range")) - F.col("range_size") / 2
    )
    shard = F.least(
        F.floor(midpoint / total_size * n_shards), F.lit(n_shards - 1)
    ).cast("int")
    running_count = F.sum("n_records").over(
        Window.partitionBy("shard").orderBy("range")
    )
    return ranges.withColumn("shard", shard).select(
        "range", "shard", (running_count - F.col("n_records")).alias("first_slot")
    )

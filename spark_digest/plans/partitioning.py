"""Repartition documents by key once, so that later per-document operations need no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spark_digest.sources.filesystem import get_file_size

DOCUMENT_KEY = ("doc_id",)

# Config key and default for the on-disk input bytes per task. Once exploded into one row per
# word, compressed text takes about 50 times its size in a task's sorts and hash tables.
PARTITION_BYTES_SETTING = "spark.digest.partitionBytes"
DEFAULT_PARTITION_BYTES = 4 * 1024 * 1024

_MAX_PARTITIONS = 2**16
_FILE_SAMPLE_SIZE = 64

# Coalescing this many partitions or fewer saves very little and produces uneven partitions.
_SMALL_SHUFFLE_PARTITIONS = 64


def partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if larger."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(configured, int(initial or 0), spark.sparkContext.defaultParallelism)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df``; 0 for a checkpoint or stream."""
    files = [] if df.isStreaming else sorted(df.inputFiles())
    sample = files[:: 1 + len(files) // _FILE_SAMPLE_SIZE]
    return (
        sum(get_file_size(df.sparkSession, uri) for uri in sample)
        * len(files)
        // max(len(sample), 1)
    )


def repartition_by_document(
    df: DataFrame, key: Sequence[str] = DOCUMENT_KEY, size: float | None = None
) -> DataFrame:
    """Repartition ``df`` by document key.

    Every later aggregation, window or join that includes the key reuses this partitioning, so word
    rows are never shuffled. The partition count scales with the input ``size`` (by default from
    :func:`estimate_input_bytes`) to keep per-task memory bounded.

    Adaptive query execution may coalesce partitions only when a small input has many of them,
    because it coalesces by compressed size, which underestimates the cost of processing text.
    """
    spark = df.sparkSession
    size = estimate_input_bytes(df) if size is None else size
    count = partition_count(spark)
    count_by_size = int(
        size
        // int(spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES)))
    )
    if count_by_size >= spark.sparkContext.defaultParallelism:
        # Use a power of two so joining small tables rarely changes the count and forces a shuffle.
        return df.repartition(
            max(count, min(2 ** count_by_size.bit_length(), _MAX_PARTITIONS)), *key
        )
    return (
        df.repartition(*key)
        if count > _SMALL_SHUFFLE_PARTITIONS
        else df.repartition(count, *key)
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by ``key`` only if it has too few splits to use every core."""
    if df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return repartition_by_document(df, [key])


def shuffle_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = DOCUMENT_KEY,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join two tables that both scale with the input, on a key that is not skewed.

    Spark underestimates the size of exploded text and might broadcast it. A sort-merge join spills
    to disk instead, and needs no shuffle for a side that is already partitioned by the join key.
    """
    return left.join(right.hint("merge"), list(on), how)

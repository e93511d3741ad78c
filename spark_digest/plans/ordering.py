"""Top-N rows, quantile ranges and running aggregates for groups too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.plans.partitioning import shuffle_join

# Number of hash buckets per group when Spark cannot push the limit below the shuffle.
_TOP_SLICES = 32


def top_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``limit`` rows under a total ``order``, with a 1-based ``rank``.

    No task receives a whole group. Without groups, or with a small limit, Spark limits each
    partition before the shuffle. Otherwise the top rows are first selected per hash bucket.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not by:
        df = df.orderBy(*order).limit(limit)
    elif limit > threshold:
        bucket = F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_SLICES))
        df = _rank_and_limit(df, order, limit, [*by, bucket])
    return _rank_and_limit(df, order, limit, by)


def _rank_and_limit(
    df: DataFrame, order: Sequence[Column | str], limit: int, by: Sequence[Column | str]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def quantile_range_filters(df: DataFrame, value: Column, n_ranges: int) -> list[Column]:
    """Return filters that split ``df`` into up to ``n_ranges`` ascending ranges of similar size.

    ``value`` must be an integer. Equal values fall in the same range; empty input yields no ranges.
    """
    probabilities = [n / n_ranges for n in range(1, n_ranges + 1)]
    [(min_value, max_value, quantiles)] = df.agg(
        F.min(value), F.max(value), F.percentile_approx(value, probabilities)
    ).collect()
    if min_value is None:
        return []
    # Clamp the quantiles: they are computed as doubles, which can round a bigint out of bounds.
    split_points = {
        max(min_value, min(quantile, max_value - 1)) for quantile in quantiles[:-1]
    }
    ends = sorted(split_points | {max_value})
    starts = [min_value, *(end + 1 for end in ends[:-1])]
    return [value.between(start, end) for start, end in zip(starts, ends)]


def with_running_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order: Column,
    bucket: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of ``value`` within each group, in ascending ``order``.

    ``bucket`` splits the ordering into a bounded number of ranges and must be non-decreasing in
    ``order``. Each range is summed independently, then offset by the totals of preceding ranges.
    """
    return _with_running_aggregate(
        df,
        name,
        value,
        order,
        bucket,
        by,
        F.sum,
        lambda local, offset: local + F.zeroifnull(offset),
    )


def with_running_max(
    df: DataFrame,
    name: str,
    value: Column,
    order: Column,
    bucket: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the running maximum of ``value`` within each group; see :func:`with_running_sum`."""
    return _with_running_aggregate(
        df, name, value, order, bucket, by, F.max, F.greatest
    )


def _with_running_aggregate(
    df: DataFrame,
    name: str,
    value: Column,
    order: Column,
    bucket: Column,
    by: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    bucketed = df.withColumn("_range", F.struct(*by, bucket.alias("bucket")))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*by, "_range")
        .agg(aggregate(value).alias("_whole"))
        .select(
            "_range", aggregate(F.col("_whole")).over(preceding_window).alias("_before")
        )
    )
    local_aggregate = aggregate(value).over(Window.partitionBy("_range").orderBy(order))
    return shuffle_join(bucketed, offsets, ["_range"]).select(
        *df.columns, combine(local_aggregate, F.col("_before")).alias(name)
    )

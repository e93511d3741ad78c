"""Group statistics and connected components for heavily skewed data."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.plans.lineage import Stage
from spark_digest.plans.partitioning import partition_count, shuffle_join


def with_group_stats(
    df: DataFrame, key_cols: Sequence[str], **least: Column
) -> DataFrame:
    """Add ``group_size`` and the group minimum of each expression in ``least`` to every row.

    Groups are salted by ``doc_id``, with as many salt values as partitions. Only the partial
    aggregates are combined per group, and the result is joined back on the salted key. Key
    columns must not be null, and ``df`` is read twice.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(partition_count(df.sparkSession)))
    salted = df.withColumn("salt", salt)
    window = Window.partitionBy(*key_cols)
    partial_stats = salted.groupBy(*key_cols, "salt").agg(
        F.count("*").alias("group_size"),
        *(F.min(expr).alias(name) for name, expr in least.items()),
    )
    group_stats = partial_stats.select(
        *key_cols,
        "salt",
        F.sum("group_size").over(window).alias("group_size"),
        *(F.min(name).over(window).alias(name) for name in least),
    )
    return shuffle_join(salted, group_stats, [*key_cols, "salt"]).drop("salt")


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Compute connected components, mapping each ``node`` to its component's minimum, ``root``.

    Root nodes have no output row. Large-star and small-star steps alternate until every component
    is a star (Kiveris et al., 2014), which takes a logarithmic number of passes even for a chain.
    Adjacency lists are never collected: each step is a partial aggregate and a join of two
    materialised tables, so Spark can split skewed partitions.
    """
    src, dst = edge_list.columns
    pairs = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = Stage.write(pairs.filter(F.col("node") != F.col("root")))
    steps = cycle([_small_star, _large_star])
    unchanged_steps = 0
    while unchanged_steps < 2 and edges.n_rows:
        min_neighbours = edges.rows.groupBy("node").agg(F.min("root").alias("least"))
        with edges, Stage.write(min_neighbours) as least:
            updated_edges = next(steps)(edges.rows, least.rows)
            edges = Stage.write(updated_edges, n_moved=F.count_if("moved"))
        unchanged_steps = 0 if edges.totals["n_moved"] else unchanged_steps + 1
    return edges.rows.select("node", "root")


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_updated = F.col("root") != F.col("least")
    node = F.when(is_updated, F.col("root")).otherwise(F.col("node"))
    return (
        edges.join(least, "node")
        .select(
            node.alias("node"), F.col("least").alias("root"), is_updated.alias("moved")
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(least.withColumnRenamed("node", "root"), "root", "left")
    is_updated = F.col("least").isNotNull()
    return joined.select(
        "node", F.coalesce("least", "root").alias("root"), is_updated.alias("moved")
    )

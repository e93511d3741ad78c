"""Joins on potentially skewed keys: broadcast joins for small tables, salted joins otherwise."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, NumericType, StructField

from spark_digest.plans.ordering import top_rows
from spark_digest.plans.partitioning import (
    DOCUMENT_KEY,
    repartition_by_document,
    estimate_input_bytes,
    partition_count,
    shuffle_join,
)

# Config key and default for the maximum size of a broadcast table, in uncompressed bytes.
BROADCAST_LIMIT_SETTING = "spark.digest.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Hash table overhead per row and per field, excluding variable-length data.
_ROW_BYTES = 48
_FIELD_BYTES = 8

# Maximum row size in a partial broadcast, so that a row limit also bounds the broadcast size.
_HEAD_ROW_BYTES = 256


def broadcast_limit(spark: SparkSession) -> int:
    """Return this package's size limit for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_in_broadcast(*tables: DataFrame) -> bool:
    """Check whether the tables' combined size is within the broadcast limit. Runs one job."""
    sizes = [table.select(_row_bytes(table).alias("size")) for table in tables]
    [(total_bytes,)] = reduce(DataFrame.union, sizes).agg(F.sum("size")).collect()
    return (total_bytes or 0) <= broadcast_limit(tables[0].sparkSession)


def _row_bytes(table: DataFrame) -> Column:
    fixed_size = F.lit(_ROW_BYTES + _FIELD_BYTES * len(table.schema)).cast("bigint")
    varlen_fields = [
        field for field in table.schema if not isinstance(field.dataType, NumericType)
    ]
    return sum(
        (F.zeroifnull(_value_bytes(field)) for field in varlen_fields), fixed_size
    )


def _value_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return _FIELD_BYTES * F.array_size(field.name)
    return F.octet_length(F.col(field.name).cast("string"))


def _hashed_broadcast_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join on a 64-bit hash of the join key, which Spark probes far faster than strings.

    The original keys are still compared, so hash collisions are safe. That comparison uses a range
    predicate, because Spark would add an equality predicate back into the hash table's key.
    """
    aliases = {column: f"_table_{column}" for column in on}
    table = table.withColumnsRenamed(aliases)
    same_hash = _hash_join_key(df, on) == _hash_join_key(table, list(aliases.values()))
    same_key = [
        F.col(name).between(F.col(alias), F.col(alias))
        for name, alias in aliases.items()
    ]
    return df.join(F.broadcast(table), [same_hash, *same_key], how).drop(
        *aliases.values()
    )


def _hash_join_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Hash the join key, widening integers so that equal int and bigint values hash the same."""
    int_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    return F.xxhash64(
        *(F.col(name).cast("bigint") if name in int_cols else name for name in key)
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to a large ``table``, salting hot keys to avoid skew.

    The r-th most frequent key accounts for at most 1/r of the rows. With P partitions, its rows
    are spread over P/r salts by the hash of ``spread_by``, and its ``table`` rows are replicated
    per salt. No salted key then holds much more than 1/P of the rows, at the cost of about P ln P
    replicas, and the broadcast list of hot keys has at most P rows. ``how`` is inner, left, semi
    or anti. If the input ``size`` is given, :func:`repartition_by_document` sets the partition
    count.
    """
    n_partitions = partition_count(df.sparkSession)
    key_counts = df.groupBy(_hash_join_key(df, on).alias("_key")).count()
    hot_keys = top_rows(key_counts, [F.desc("count"), "_key"], n_partitions)
    salts = hot_keys.select(
        "_key", F.ceil(n_partitions / F.col("rank")).alias("_salts")
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        keyed = side.withColumn("_key", _hash_join_key(side, on)).join(
            F.broadcast(salts), "_key", "left"
        )
        return keyed.select(*side.columns, salt.alias("_salt"))

    salted = with_salt(df, F.pmod(F.xxhash64(*spread_by), n_salts))
    if size:
        salted = repartition_by_document(salted, [*on, "_salt"], size)
    replicated = with_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return shuffle_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def partial_broadcast_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    rank_col: str,
    document_key: Sequence[str],
) -> DataFrame:
    """Join document words to a large materialized table with a key frequency rank in ``rank_col``.

    The most frequent keys are broadcast, up to the size limit, so most rows avoid a shuffle. Each
    remaining key is shuffled once per document that contains it, and the matches are repartitioned
    by document. That shuffle is only skewed if the table misranks a hot key, in which case adaptive
    query execution can split the partition. Rows whose key is not in the table are dropped.
    """
    max_rows = broadcast_limit(df.sparkSession) // _HEAD_ROW_BYTES
    head = (
        table.filter(_row_bytes(table) <= _HEAD_ROW_BYTES)
        .orderBy(rank_col, *on)
        .limit(max_rows)
    )
    head_matches = _hashed_broadcast_join(df, head, on, "inner")

    group_key = list(dict.fromkeys([*document_key, *on]))
    payload = F.struct(*(column for column in df.columns if column not in group_key))
    unmatched_groups = _hashed_broadcast_join(df, head, on, "anti").groupBy(*group_key)
    joined = shuffle_join(
        unmatched_groups.agg(F.collect_list(payload).alias("_rows")), table, on
    )
    repartitioned = repartition_by_document(
        joined, document_key, estimate_input_bytes(df)
    )
    tail_matches = repartitioned.withColumn("_row", F.explode("_rows"))
    return head_matches.union(
        tail_matches.select("*", "_row.*").select(*head_matches.columns)
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, for many-to-one joins from a much larger DataFrame."""

    table: DataFrame
    key: Sequence[str]
    is_small: bool

    @classmethod
    def measured(cls, table: DataFrame, key: Sequence[str]) -> "Lookup":
        """Create a lookup, evaluating ``table`` to check its size. Truncate costly lineage first."""
        return cls(table, key, fits_in_broadcast(table))

    def join_to(
        self,
        df: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = DOCUMENT_KEY,
        size: int | None = None,
    ) -> DataFrame:
        """Broadcast a small table to avoid shuffling ``df``; otherwise use a salted join."""
        if self.is_small:
            return _hashed_broadcast_join(df, self.table, self.key, how)
        return salted_join(df, self.table, self.key, how, spread_by, size)


def with_group_value(
    df: DataFrame, values: DataFrame, by: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add a per-group aggregate to every row, avoiding a window that sends a group to one task.

    ``values`` has the ``by`` columns, which must not be null, and one value column. If ``by`` is
    empty it has a single row, which is used as a scalar subquery.
    """
    if by:
        return Lookup.measured(values, by).join_to(df, spread_by=spread_by)
    [value_col] = values.columns
    return df.withColumn(value_col, values.scalar())


def join_documents(
    documents: DataFrame, table: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a table unique by ``doc_id``; broadcast it if small to avoid a shuffle."""
    if fits_in_broadcast(table):
        return documents.join(F.broadcast(table), "doc_id", how)
    return shuffle_join(repartition_by_document(documents), table, how=how)


def semi_join_documents(documents: DataFrame, other: DataFrame) -> DataFrame:
    """Keep only documents whose ``doc_id`` is in ``other``, to avoid processing the rest."""
    return join_documents(documents, other.select("doc_id").distinct(), "semi")

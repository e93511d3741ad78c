"""Test helpers for building small DataFrames and collecting results as Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORKED_EXAMPLE = (
    "Comet comet dust. It is. Ice rock dust gas. Orbit. Rock gas.",
    "Ice rock gas.",
    "Rock gas dust.",
    "Gas moon.",
)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame from the given texts, with ``doc_id`` starting at 0."""
    return make_dataframe(spark, "doc_id bigint, text string", enumerate(texts))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (default: ``doc_id``)."""
    return [row[-1] for row in collect_sorted_rows(df, *order_by or ["doc_id"], column)]

"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spark_digest.sources.tables import SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, comparing doubles with a floating-point tolerance."""
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual_table), _sorted_rows(expected)):
        assert left == right or _values_match(
            left, right
        ), f"{left} differs from {right}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype) or pa.types.is_large_list(dtype):
        return f"list of {_type_name(dtype.value_type)}"
    return (
        "timestamp"
        if pa.types.is_timestamp(dtype)
        else str(dtype).removeprefix("large_")
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*sorted_table.to_pydict().values()))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-290)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right

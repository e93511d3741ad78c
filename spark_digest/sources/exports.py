"""Export summaries, keywords or sentences to downstream systems as Parquet, JSON Lines or text."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spark_digest.plans.concurrency import run_concurrently
from spark_digest.sources import filesystem

EXPORT_FORMATS = ("parquet", "json", "text")
ARCHIVE_SUBFOLDER = "_earlier"


def write_results(
    df: DataFrame, folder: str, formats: Sequence[str] = EXPORT_FORMATS
) -> dict[str, str]:
    """Write ``df`` as plain part files to ``<folder>/<format>``, replacing any previous export.

    All formats are staged before any is moved into place, so a failed write leaves the previous
    export readable. Replaced exports are archived under ``<folder>/_earlier``, not deleted.

    The ``text`` format writes unescaped tab-separated values, which suits sentences and keywords.
    A null, or a value containing a tab or line break, fails the export to avoid corrupt output.

    Returns:
        A mapping from each format to its output folder.
    """
    spark = df.sparkSession
    target_dirs = {fmt: _format_folder(folder, fmt) for fmt in formats}
    archive_dir = f"{folder}/{ARCHIVE_SUBFOLDER}/{uuid.uuid4().hex}"
    with filesystem.scratch_folder(spark, folder) as staging_dir:
        if len(target_dirs) > 1:
            _write(df, staging_dir, "parquet")
            df = read_results(spark, staging_dir, "parquet", df.schema.toDDL())
        pending_formats = [
            fmt
            for fmt in target_dirs
            if not filesystem.exists(spark, f"{staging_dir}/{fmt}")
        ]
        run_concurrently(
            lambda fmt: _write(df, staging_dir, fmt), pending_formats, spark
        )
        for fmt, target_dir in target_dirs.items():
            if filesystem.exists(spark, target_dir):
                filesystem.move(spark, target_dir, f"{archive_dir}/{fmt}")
            filesystem.move(spark, f"{staging_dir}/{fmt}", target_dir)
    return target_dirs


def read_results(
    spark: SparkSession, folder: str, file_format: str, schema: str
) -> DataFrame:
    """Read the export in the given format, using a DDL schema string."""
    path = filesystem.escape_glob(_format_folder(folder, file_format))
    if file_format != "text":
        return spark.read.load(path, file_format, schema)
    values = F.split("value", "\t")
    fields = enumerate(StructType.fromDDL(schema))
    columns = (values[i].cast(field.dataType).alias(field.name) for i, field in fields)
    return spark.read.text(path).select(*columns)


def _format_folder(folder: str, file_format: str) -> str:
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"The format must be one of {EXPORT_FORMATS}, not {file_format!r}"
        )
    return f"{folder}/{file_format}"


def _write(df: DataFrame, folder: str, file_format: str) -> None:
    if file_format == "text":
        df = df.select(F.concat_ws("\t", *map(_to_text_field, df.columns)))
    df.write.save(_format_folder(folder, file_format), file_format)


def _to_text_field(column: str) -> Column:
    value = F.col(column).cast("string")
    error_message = (
        f"A value of {column} is null or holds a tab or line break; export it as JSON"
    )
    return F.when(~value.rlike(r"[\t\n\r]"), value).otherwise(
        F.raise_error(error_message)
    )

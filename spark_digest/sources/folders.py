"""Readers for folders of UTF-8 text files: a training *corpus*, or an *input* folder to summarize.

Only non-empty files directly in the folder are read, and ``path`` is relative to the folder.

Spark's built-in file sources skip names that start with ``_`` or ``.``, fail on names containing a
colon and strip a leading byte order mark. To avoid this, the folder is listed non-recursively into
a DataFrame, and the executors read the listed files through PyArrow's file systems.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.functions.text import join_lines
from spark_digest.plans.partitioning import partition_count, shuffle_join
from spark_digest.plans.workers import register_module_by_value
from spark_digest.sources import filesystem

register_module_by_value(__name__)

TEXT_EXTENSIONS = ("txt",)

# Split size for corpus files, and the approximate size of each Arrow batch that a task emits.
RANGE_BYTES = 1024 * 1024

_LISTING_SCHEMA = "path string, length bigint"
_LINE_BREAK_PATTERN = re.compile(rb"[\r\n]")
_LOOK_AHEAD_BYTES = 16 * 1024


def list_text_files(
    spark: SparkSession,
    folder: str,
    extensions: Sequence[str] = TEXT_EXTENSIONS,
    case_sensitive: bool = True,
) -> DataFrame:
    """List the ``path`` and ``length`` in bytes of a folder's text files without opening them."""
    return _list_files_with_offsets(spark, folder, extensions, case_sensitive).select(
        "path", "length"
    )


def read_corpus_lines(
    spark: SparkSession,
    folder: str,
    extensions: Sequence[str] = TEXT_EXTENSIONS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read each non-empty line as a training document: unique ``doc_id``, ``path`` and ``text``.

    Extension matching is case-insensitive. Files are split across tasks in ranges of
    ``range_bytes``. IDs are derived from each line's position in the corpus, so they are
    deterministic across task retries.
    """
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ranges_df = (
        _list_files_with_offsets(spark, folder, extensions, case_sensitive=False)
        .withColumn("start", F.explode(start_offsets))
        .withColumn("end", F.col("start") + range_bytes)
    )
    chunks_df = _with_content(ranges_df, folder, _read_lines_in_range, "start", "end")
    # Splitting on a single literal character avoids regex matching.
    lines = F.split(F.replace("content", F.lit("\r"), F.lit("\n")), "\n")
    return (
        chunks_df.select("*", F.posexplode_outer(lines).alias("line_no", "text"))
        .filter(F.col("text") != "")
        .selectExpr("bytes_before + start + line_no AS doc_id", "path", "text")
    )


def read_documents(
    spark: SparkSession, folder: str, extensions: Sequence[str] = TEXT_EXTENSIONS
) -> DataFrame:
    """Read each file as a document with ``path``, ``doc_id`` (a hash of the path) and ``text``.

    Extension matching is case-sensitive. Lines are joined with spaces; the text is otherwise
    unchanged.
    """
    return _read_files_as_documents(list_text_files(spark, folder, extensions), folder)


def watch_documents(
    spark: SparkSession,
    folder: str,
    journal_path: str,
    extensions: Sequence[str] = TEXT_EXTENSIONS,
) -> DataFrame:
    """Return a streaming version of :func:`read_documents` that emits each new file once.

    Each call lists the folder and appends new file names to the Parquet table at ``journal_path``,
    which is the streaming source. Files must arrive atomically: write them with a different
    extension or to another location, then rename them.
    """
    new_files_df = list_text_files(spark, folder, extensions)
    journal_glob = filesystem.escape_glob(journal_path)
    if filesystem.exists(spark, journal_path):
        seen_files_df = spark.read.schema(_LISTING_SCHEMA).parquet(journal_glob)
        new_files_df = shuffle_join(new_files_df, seen_files_df, ["path"], "anti")
    new_files_df.write.parquet(journal_path, mode="append")
    return _read_files_as_documents(
        spark.readStream.schema(_LISTING_SCHEMA).parquet(journal_glob), folder
    )


def _list_files_with_offsets(
    spark: SparkSession, folder: str, extensions: Sequence[str], case_sensitive: bool
) -> DataFrame:
    """List files sorted by name, each with the cumulative size in bytes of the preceding files."""
    normalize_case = str if case_sensitive else str.lower
    suffixes = tuple(normalize_case(f".{extension}") for extension in extensions)
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"The folder {folder} does not exist")
    arrow_fs, root = fs.FileSystem.from_uri(filesystem.to_arrow_uri(spark, folder))
    files = sorted(
        (entry.base_name, entry.size)
        for entry in arrow_fs.get_file_info(fs.FileSelector(root))
        if entry.is_file
        and entry.size
        and normalize_case(entry.base_name).endswith(suffixes)
    )
    names = pa.array([name for name, _ in files], pa.string())
    lengths = np.array([length for _, length in files], np.int64)
    columns = {
        "path": names,
        "length": lengths,
        "bytes_before": lengths.cumsum() - lengths,
    }
    return spark.createDataFrame(pa.table(columns))


def _read_files_as_documents(files_df: DataFrame, folder: str) -> DataFrame:
    return _with_content(files_df, folder, lambda file: file.read()).select(
        "path",
        F.xxhash64("path").alias("doc_id"),
        join_lines(F.col("content")).alias("text"),
    )


def _with_content(
    df: DataFrame, folder: str, read_fn: Callable[..., bytes], *arg_cols: str
) -> DataFrame:
    """Add a ``content`` column by calling ``read_fn`` with each row's file and ``arg_cols`` values."""
    uri = filesystem.to_arrow_uri(df.sparkSession, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for n_read, row in enumerate(batch.to_pylist(), start=1):
                with arrow_fs.open_input_file(f"{root}/{row['path']}") as file:
                    contents.append(read_fn(file, *map(row.get, arg_cols)))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= RANGE_BYTES or n_read == len(batch):
                    batch_slice = batch[n_read - len(contents) : n_read]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    repartitioned_df = df.repartition(partition_count(df.sparkSession))
    binary_df = repartitioned_df.mapInArrow(
        read_files, f"{df.schema.toDDL()}, content binary"
    )
    return binary_df.withColumn("content", F.col("content").cast("string"))


def _read_lines_in_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, end)``."""
    file.seek(max(start - 1, 0))
    chunks = [file.read(end - file.tell())]
    if start:
        first_break = _LINE_BREAK_PATTERN.search(chunks[0])
        chunks = [chunks[0][first_break.end() :] if first_break else b""]
    while chunks[-1] and not chunks[-1].endswith((b"\r", b"\n")):
        next_chunk = file.read(_LOOK_AHEAD_BYTES)
        next_break = _LINE_BREAK_PATTERN.search(next_chunk)
        chunks.append(next_chunk[: next_break.end()] if next_break else next_chunk)
    return b"".join(chunks)

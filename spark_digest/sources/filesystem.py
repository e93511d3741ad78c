"""Small-file I/O and directory listing helpers for any file system Spark is configured to use."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape wildcards in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path, which may lack a scheme, to a fully qualified URI for PyArrow."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file from ``DataFrame.inputFiles``, or 0 if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen() if fs.exists(hadoop_path) else 0


def list_subfolders_containing(
    spark: SparkSession, folder: str, file_name: str
) -> list[str]:
    """Return the sorted names of the direct subfolders that contain ``file_name``."""
    names = _list_subfolders(spark, folder)
    return [name for name in names if exists(spark, f"{folder}/{name}/{file_name}")]


def get_subfolder_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each direct subfolder, keyed by name."""

    def get_size(name: str) -> int:
        fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
        return fs.getContentSummary(hadoop_path).getLength()

    return {name: get_size(name) for name in _list_subfolders(spark, folder)}


def _list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


class ManagedFolder:
    """A new, randomly named subfolder. These are the only paths this package ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._location, True)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named temporary subfolder, yield its path and delete it on exit."""
    folder = ManagedFolder(spark, parent, "scratch")
    try:
        yield folder.path
    finally:
        folder.remove()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)

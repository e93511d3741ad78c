"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spark_digest.sources.filesystem import ManagedFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Staging folders written during the innermost active ``Stage.build`` call.
_scratch_folders: ContextVar[list[ManagedFolder]] = ContextVar("scaffolding")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder, which is
    removed when the program ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="spark-digest-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint and return the checkpointed DataFrame."""
    sc = df.sparkSession.sparkContext
    folder = get_checkpoint_folder(df.sparkSession)
    if urlparse(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return df.checkpoint()


@dataclass(frozen=True)
class Stage:
    """A staging table, written as Parquet to the checkpoint folder and read back from there.

    Unlike a checkpoint, it is compressed, supports column pruning, gives Spark accurate size
    statistics, and can be deleted as soon as it is no longer needed.
    """

    rows: DataFrame
    totals: dict[str, Any]
    folder: ManagedFolder

    @classmethod
    def write(cls, df: DataFrame, **totals: Column) -> "Stage":
        """Materialize ``df`` and compute the named aggregates in the same pass."""
        spark = df.sparkSession
        observation = Observation()
        folder = ManagedFolder(spark, get_checkpoint_folder(spark), "stage")
        _scratch_folders.get([]).append(folder)
        metrics = [
            total.alias(name)
            for name, total in {**totals, "n_rows": F.count("*")}.items()
        ]
        observed = df.observe(observation, *metrics)
        writer = observed.write.option("parquet.compression.codec.zstd.level", 1)
        writer.parquet(folder.path, mode="append", compression="zstd")
        return cls(
            spark.read.schema(df.schema).parquet(escape_glob(folder.path)),
            observation.get,
            folder,
        )

    @classmethod
    def build(cls, build_fn: Callable[[], DataFrame]) -> "Stage":
        """Materialize the result of ``build_fn`` and delete any intermediate stages it wrote."""
        folders: list[ManagedFolder] = []
        try:
            context = copy_context()
            context.run(_scratch_folders.set, folders)
            return cls.write(context.run(build_fn))
        finally:
            for folder in folders:
                folder.remove()

    @property
    def n_rows(self) -> int:
        """The number of rows written."""
        return self.totals["n_rows"]

    def discard(self) -> None:
        """Delete the staged files. No pending computation may depend on ``rows``."""
        self.folder.remove()

    def __enter__(self) -> "Stage":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a :class:`Stage` whose files are retained for lazy downstream reads."""
    return Stage.write(df).rows

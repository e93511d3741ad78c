"""Crash-safe storage for results that are written incrementally in batches."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spark_digest.sources import filesystem

DEFAULT_BUCKETS = 16

# For each bucket, a mapping of live part subfolders to their sizes in bytes, oldest first.
Buckets = list[dict[str, int]]


@dataclass(frozen=True)
class StoredTable:
    """A table of Parquet subfolders (*parts*), with numbered manifests that track the live parts.

    Every write goes to a new subfolder and nothing is deleted or overwritten. As a result, partial
    writes are ignored, replayed batches are skipped, and previously read DataFrames stay valid.
    Concurrent writers are not supported.

    Attributes:
        spark: the session used for reads.
        folder: the table's root path.
        schema: the table schema, as a DDL string.
        combine: merges the rows of consecutive batches, for example by summing counts or keeping
            the latest row per key. By default, batches are simply unioned.
        n_buckets: the number of buckets for a new table, hash-partitioned by ``doc_id``.
        max_parts: the number of parts above which a bucket's newest parts are compacted.
    """

    spark: SparkSession
    folder: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    n_buckets: int = 1
    max_parts: int = 16

    def next_batch(self) -> int:
        """Return the last committed batch id plus one, or 0 for a new table."""
        return self._manifest()[0]

    def live_folders(self) -> list[str]:
        """Return the paths of the live parts. All other parts are safe to delete."""
        return [
            f"{self.folder}/{part}" for bucket in self._buckets() for part in bucket
        ]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the buckets of the ids in ``near``."""
        return self.combine(
            self._load(part for bucket in self._buckets(near) for part in bucket)
        )

    def layers(self, near: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the base rows (each bucket's oldest part) and the later delta rows, uncombined."""
        buckets = [list(bucket) for bucket in self._buckets(near)]
        return (
            self._load(part for bucket in buckets for part in bucket[:1]),
            self._load(part for bucket in buckets for part in bucket[1:]),
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` as the given batch (default: the next), unless it is already committed."""
        next_batch, buckets = self._manifest()
        batch = next_batch if batch is None else batch
        if batch < next_batch:
            return
        buckets = self._write(df, batch, buckets)
        fragmented = [bucket for bucket in buckets if len(bucket) > self.max_parts]
        if to_compact := {
            part for bucket in fragmented for part in _select_parts_to_compact(bucket)
        }:
            retained = [
                {p: size for p, size in parts.items() if p not in to_compact}
                for parts in buckets
            ]
            buckets = self._write(self.combine(self._load(to_compact)), batch, retained)
        self._commit(batch, buckets)

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with ``df``. Readers see the old rows until the commit."""
        batch = self.next_batch()
        self._commit(batch, self._write(df, batch, [{}] * self.n_buckets))

    def _buckets(self, near: DataFrame | None = None) -> Buckets:
        buckets = self._manifest()[1]
        if near is None:
            return buckets
        return [
            buckets[n]
            for (n,) in near.select(_bucket_id(len(buckets))).distinct().collect()
        ]

    def _load(self, parts: Iterable[str]) -> DataFrame:
        paths = [filesystem.escape_glob(f"{self.folder}/{part}") for part in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, batch: int, buckets: Buckets) -> Buckets:
        """Write a new part for each bucket that receives rows, and return the updated buckets."""
        subfolder = f"parts/{batch:012d}-{uuid.uuid4().hex}"
        buckets = list(buckets)
        columns = [df[f.name].cast(f.dataType) for f in StructType.fromDDL(self.schema)]
        df = df.select(*columns, _bucket_id(len(buckets)).alias("bucket"))
        if len(buckets) > 1:
            df = df.hint("rebalance", "bucket")
        df.write.partitionBy("bucket").parquet(f"{self.folder}/{subfolder}")
        for part, size in filesystem.get_subfolder_sizes(
            self.spark, f"{self.folder}/{subfolder}"
        ).items():
            bucket_id = int(part.removeprefix("bucket="))
            buckets[bucket_id] = buckets[bucket_id] | {f"{subfolder}/{part}": size}
        return buckets

    def _commit(self, batch: int, buckets: Buckets) -> None:
        content = json.dumps({"batch": batch, "buckets": buckets})
        filesystem.create_text_file(
            self.spark, self._manifest_path(self._count_manifests()), content
        )

    def _manifest(self) -> tuple[int, Buckets]:
        """Return the next batch id and the live parts, based on the latest manifest."""
        if not (count := self._count_manifests()):
            return 0, [{}] * self.n_buckets
        latest = json.loads(
            filesystem.read_text(self.spark, self._manifest_path(count - 1))
        )
        return latest["batch"] + 1, latest["buckets"]

    def _count_manifests(self) -> int:
        """Count manifests by binary search to avoid a listing. Relies on consecutive numbering."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:012d}.json"


def _bucket_id(n_buckets: int) -> Column:
    if n_buckets == 1:
        return F.lit(0)
    return F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(n_buckets))


def _select_parts_to_compact(bucket: dict[str, int]) -> list[str]:
    """Select the newest parts, stopping before a much larger one to limit write amplification."""
    sizes, count = list(bucket.values()), 2
    while count < len(sizes) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
        count += 1
    return list(bucket)[-count:]

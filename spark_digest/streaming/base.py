"""Shared base for streaming jobs: an output folder, its checkpoint, and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spark_digest.plans.lineage import get_checkpoint_folder
from spark_digest.plans.partitioning import partition_count
from spark_digest.sources.filesystem import escape_glob, scratch_folder
from spark_digest.sources.tables import SCHEMAS

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_table_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, using the table's declared schema."""
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(escape_glob(path))


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to results stored in ``folder``.

    After a failure, Spark replays the last micro-batch with the same batch id. Every job applies
    batches idempotently, so no input is lost or double-counted. To resume a job, start a new one
    on the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Call :meth:`start` with streaming config defaults applied, and await termination."""
        with _temporary_stream_defaults(self.spark):
            query = self.start(stream, interval)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger every ``interval``, e.g. "1 minute"."""
        tracked_stream = self.track(stream)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            tracked_stream.writeStream.outputMode("update")
            .foreachBatch(
                self.apply if tracked_stream is stream else self._store_and_apply
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def track(self, stream: DataFrame) -> DataFrame:
        """Add the job's stateful transformations to the stream, if it has any."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored results. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored results as of the last committed batch."""

    def _store_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize a stateful batch so it is computed once, as Spark requires, then apply it.

        Downstream steps then run as a regular batch plan, where adaptive execution is not disabled.
        """
        with scratch_folder(self.spark, get_checkpoint_folder(self.spark)) as tmp_dir:
            batch_df.write.parquet(f"{tmp_dir}/batch")
            staged_df = self.spark.read.schema(batch_df.schema).parquet(
                escape_glob(f"{tmp_dir}/batch")
            )
            self.apply(staged_df, batch_id)


@contextmanager
def _temporary_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys that the session has not set."""
    defaults = {
        # Use RocksDB because the state grows with the feed and would soon exceed the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Otherwise Spark launches one task per file in a batch just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": partition_count(
            spark
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Shuffle many small fixed-size records per document by packing them into a few binary rows.

With one row per record, the row overhead would exceed the payload. Instead, each task packs its
records into one binary value per bucket, Spark groups the values, and each bucket is unpacked as
one NumPy array. The bucket count scales with the corpus to keep the bucket size constant.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spark_digest.llm.arrays import run_start_mask
from spark_digest.llm.blocks import TextBlock, text_blocks
from spark_digest.llm.hashing import mix
from spark_digest.plans.lineage import Stage
from spark_digest.plans.partitioning import partition_count

BUCKET_RECORDS = 250_000

# Sample one in SAMPLE_ONE_IN documents to detect hot keys, and broadcast at most MAX_HOT_KEYS.
# Any key cut off by this limit accounts for less than four millionths of the sampled records.
SAMPLE_ONE_IN = 64
MAX_HOT_KEYS = 2**18

_LOW_BITS = 2**19 - 1
_PACKED_SCHEMA = "bucket int, payload binary"

Extract = Callable[[TextBlock], np.ndarray]


class ShuffleStep(NamedTuple):
    """A single shuffle. ``route`` returns the bigint partition key used to bucket each record, and
    ``reduce`` transforms a bucket's records into records of dtype ``result``.
    """

    route: Callable[[np.ndarray], np.ndarray]
    reduce: Callable[[np.ndarray], np.ndarray]
    result: np.dtype


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array. The first field given must be an array; omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    """Convert a structured array to an Arrow record batch."""
    return pa.record_batch({name: records[name].copy() for name in records.dtype.names})


def to_spark_schema(dtype: np.dtype) -> StructType:
    """Convert a structured dtype to a Spark schema."""
    return from_arrow_schema(to_record_batch(np.zeros(0, dtype)).schema)


@dataclass(frozen=True)
class Exchange:
    """Shuffle plan for a corpus: the bucket count and the hot keys.

    Records start with the bigint fields ``key`` and ``doc_id``. ``hot`` holds the minimum sampled
    record for each hot key along with the key's sample count ``n``, sorted by key.
    """

    dtype: np.dtype
    n_buckets: int
    hot: Broadcast

    def find_hot(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of hot-key records and, for each, its key's minimum sampled record."""
        hot = self.hot.value
        # Prefilter on the low bits, which rules out most keys far faster than a binary search.
        may_be_hot = np.zeros(_LOW_BITS + 1, bool)
        may_be_hot[hot["key"] & _LOW_BITS] = True
        indices = np.flatnonzero(may_be_hot[records["key"] & _LOW_BITS])
        positions = np.searchsorted(hot["key"][:-1], records["key"][indices])
        is_hot = hot["key"][positions] == records["key"][indices]
        return indices[is_hot], hot[positions[is_hot]]

    def estimated_sizes(self, records: np.ndarray) -> np.ndarray:
        """Estimate the frequency of each record's key, using 0 for keys that are not hot."""
        sizes, (indices, sampled) = np.zeros(len(records), np.int64), self.find_hot(
            records
        )
        sizes[indices] = sampled["n"] * SAMPLE_ONE_IN
        return sizes

    def after_sampled(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter :meth:`find_hot` to records with a higher ``doc_id`` than the sampled record."""
        indices, sampled = self.find_hot(records)
        is_later = records["doc_id"][indices] > sampled["doc_id"]
        return indices[is_later], sampled[is_later]

    def route_by_key(self, records: np.ndarray) -> np.ndarray:
        """Return partition keys, salting hot keys when the broadcast holds an earlier record."""
        partition_keys, (indices, _) = records["key"].copy(), self.after_sampled(
            records
        )
        partition_keys[indices] += records["doc_id"][indices]
        return partition_keys


def plan_exchange(
    texts: DataFrame,
    extract: Extract,
    dtype: np.dtype,
    bytes_per_record: float,
    hot_threshold: int,
) -> Exchange:
    """Choose the bucket count and detect keys with about ``hot_threshold`` records or more.

    Sampling only affects partitioning; every record is still shuffled.
    """

    def extract_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(to_record_batch, _extract_records(batches, extract))

    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ONE_IN)) == 0
    sample_cols = {
        "size": F.octet_length("text"),
        "text": F.when(is_sampled, F.col("text")),
    }
    with Stage.write(texts.withColumns(sample_cols), size=F.sum("size")) as stage:
        hot = (
            stage.rows.where(F.col("text").isNotNull())
            .mapInArrow(extract_sample, to_spark_schema(dtype))
            .groupBy("key")
            .agg(F.count("*").alias("n"), F.min(F.struct(*dtype.names)).alias("least"))
            .where(F.col("n") * SAMPLE_ONE_IN >= hot_threshold)
            .orderBy(F.desc("n"), "key")
            .limit(MAX_HOT_KEYS)
            .select("least.*", "n")
            .toArrow()
            .sort_by("key")
        )
    n_records = (stage.totals["size"] or 0) / bytes_per_record
    n_buckets = max(
        int(n_records / BUCKET_RECORDS), partition_count(texts.sparkSession)
    )
    hot_dtype = np.dtype([*dtype.descr, ("n", "i8")])
    records = make_records(
        hot_dtype, **{name: hot[name].to_numpy() for name in hot_dtype.names}
    )
    return Exchange(
        dtype, n_buckets, texts.sparkSession.sparkContext.broadcast(records)
    )


def run_exchange(
    exchange: Exchange, texts: DataFrame, extract: Extract, *steps: ShuffleStep
) -> DataFrame:
    """Extract records from all texts and run one shuffle per step."""

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _extract_records(batches, extract):
            yield _pack(records, steps[0].route(records), exchange.n_buckets)

    df = texts.mapInArrow(extract_and_pack, _PACKED_SCHEMA)
    dtype = exchange.dtype
    for step, next_step in zip_longest(steps, steps[1:]):
        df = _reduce(df, dtype, step, next_step, exchange.n_buckets)
        dtype = step.result
    return df


def _extract_records(
    batches: Iterable[pa.RecordBatch], extract: Extract
) -> Iterator[np.ndarray]:
    """Yield the records of a task's documents, buffering about two buckets' worth at a time."""
    buffer, count = [], 0
    for block in text_blocks(batches):
        buffer.append(extract(block))
        count += len(buffer[-1])
        if count >= 2 * BUCKET_RECORDS:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _reduce(
    packed: DataFrame,
    dtype: np.dtype,
    step: ShuffleStep,
    next_step: ShuffleStep | None,
    n_buckets: int,
) -> DataFrame:
    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        records = step.reduce(_unpack(bucket, dtype))
        if next_step:
            return pa.table(_pack(records, next_step.route(records), n_buckets))
        return pa.table(to_record_batch(records))

    schema = _PACKED_SCHEMA if next_step else to_spark_schema(step.result)
    return packed.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def _pack(
    records: np.ndarray, partition_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (mix(partition_keys.astype(np.uint64)) % n_buckets).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    content = records.view(np.uint8).reshape(-1, records.itemsize)[order]
    # Transpose into byte planes so the high bytes of small numbers form highly compressible runs.
    payloads = pa.array(
        [part.T.tobytes() for part in np.split(content, starts)[1:]], pa.binary()
    )
    return pa.record_batch({"bucket": buckets[order[starts]], "payload": payloads})


def _unpack(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    payloads = bucket["payload"].to_pylist()
    planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads
    ]
    return np.ascontiguousarray(np.hstack(planes).T).view(dtype).ravel()

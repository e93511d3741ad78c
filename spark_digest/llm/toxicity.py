"""A toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013).

Features are hashed unigrams, bigrams, skip-grams and word prefixes, which approximate stems in
inflected languages. Each coordinate has its own learning rate, and L1 regularization keeps nearly
all weights at exactly zero, so the model is small enough to broadcast.

Training uses all labeled documents. They are partitioned into shards of bounded size, one task
trains on each shard, and Spark averages the resulting optimizer states.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.llm.blocks import LOWER_ALPHANUMERIC, TextBlock, text_blocks
from spark_digest.llm.documents import select_texts, with_text
from spark_digest.llm.hashing import combine, mix
from spark_digest.plans.lineage import Stage
from spark_digest.sources.filesystem import escape_glob

DEFAULT_TOXICITY_THRESHOLD = 0.7

_STATE_SCHEMA = "coordinate bigint, z float, root_n float"
_PAIR_DISTANCES = (1, 2)
_STEM_BYTES = (4, 5, 6, 7)

# Features saturate at one occurrence per _FULL_RATE_WORDS; _SMOOTHING_WORDS pads the text length.
_FULL_RATE_WORDS = 100
_SMOOTHING_WORDS = 200


@dataclass(frozen=True)
class FtrlOptions:
    """FTRL hyperparameters.

    ``alpha``, ``beta``, ``l1`` and ``l2`` follow the paper; ``l1`` and ``l2`` are per pass. Model
    size is bounded by ``2 ** hash_bits`` coordinates. Each shard holds about ``shard_bytes`` of
    text and is read up to ``max_passes`` times to reach ``min_updates`` steps.

    ``shard_bytes`` also limits what the model can learn: L1 applies per shard and again after
    averaging, so a term that is too rare within each shard gets no weight at any shard count.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.8
    l2: float = 0.0
    hash_bits: int = 22
    shard_bytes: int = 32 * 1024 * 1024
    min_updates: int = 12_000
    max_passes: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.hash_bits <= 24:
            raise ValueError("hash_bits must be between 1 and 24")
        if (
            min(
                self.alpha,
                self.beta,
                self.shard_bytes,
                self.min_updates,
                self.max_passes,
            )
            <= 0
        ):
            raise ValueError("Rates, sizes and counts must be positive")

    def weights(self, z: np.ndarray, root_n: np.ndarray, passes: int) -> np.ndarray:
        """Compute weights with the proximal step.

        ``z`` holds the adjusted gradient sums and ``root_n`` the root sum of squared gradients.
        """
        thresholded = np.clip(z, -self.l1 * passes, self.l1 * passes) - z
        return thresholded / ((self.beta + root_n) / self.alpha + self.l2 * passes)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of nonzero weights. Coordinate ``2 ** hash_bits`` is the intercept."""

    hash_bits: int
    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the toxicity probability. Null or empty text is scored by the intercept alone."""
        broadcast_weights = spark.sparkContext.broadcast(
            (self.coordinates, self.weights)
        )
        hash_bits = self.hash_bits

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(2**hash_bits + 1)
            weights.put(*broadcast_weights.value)
            active_mask = weights != 0
            for texts in batches:
                blocks = text_blocks([pa.record_batch({"text": texts})])
                margins = [
                    _compute_margins(block, hash_bits, weights, active_mask)
                    for block in blocks
                ]
                yield pa.array(_sigmoid(np.concatenate([[], *margins])))

        return toxicity(text.cast("string"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        row = {name: [value] for name, value in vars(self).items()}
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        [(hash_bits, coordinates, weights)] = spark.read.parquet(
            escape_glob(path)
        ).collect()
        return cls(hash_bits, np.array(coordinates, np.int64), np.array(weights, float))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, options: FtrlOptions = FtrlOptions()
) -> ToxicityModel:
    """Train on the full text of documents, joined by id to the ``toxic`` column of ``labels``.

    Null and unmatched labels are ignored. Conflicting labels resolve to toxic, and documents are
    not deduplicated. With no training examples, every text scores 0.5. The model depends only on
    the data and options, not on the cluster.
    """
    resolved_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    examples = with_text(resolved_labels, select_texts(documents))
    with Stage.write(examples, size=F.sum(F.octet_length("text"))) as stage:
        n_shards = (stage.totals["size"] or 0) // options.shard_bytes + 1
        required_passes = options.min_updates * n_shards / max(stage.n_rows, 1)
        passes = min(options.max_passes, math.ceil(required_passes))
        state = (
            stage.rows.withColumn("turn", F.xxhash64("doc_id", "text"))
            .repartitionById(n_shards, F.pmod("turn", F.lit(n_shards)).cast("int"))
            .sortWithinPartitions("turn")
            .mapInArrow(partial(_train_shard, options, passes), _STATE_SCHEMA)
            .groupBy("coordinate")
            .agg(
                (_deterministic_sum("z") / n_shards).alias("z"),
                (_deterministic_sum("root_n") / F.count("*")).alias("root_n"),
            )
            .filter(F.abs("z") > options.l1 * passes)
            .toArrow()
            .sort_by("coordinate")
        )
    coordinates, z, root_n = (column.to_numpy() for column in state.columns)
    return ToxicityModel(
        options.hash_bits, coordinates, options.weights(z, root_n, passes)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each row.

    Produces one output row per input row without a shuffle, even for null or duplicate ids.
    The score depends only on the full text, so identical texts score the same. Null text is
    treated as empty. Other columns are ignored. Empty input returns no rows.
    """
    score = model.score(documents.sparkSession, F.col("text"))
    return select_texts(documents).select("doc_id", score.alias("score"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
) -> DataFrame:
    """Score rows independently and keep those below the threshold, preserving all columns."""
    return documents.filter(
        model.score(documents.sparkSession, F.col("text")) < threshold
    )


def _deterministic_sum(col_name: str) -> Column:
    """Sum a column as decimals so the result is independent of row order."""
    return F.sum(F.col(col_name).cast("decimal(28, 9)")).cast("double")


def _extract_features(
    block: TextBlock, hash_bits: int, active_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sparse features as row, coordinate and value arrays, sorted by row.

    If ``active_mask`` is given, only the coordinates it selects are included.
    """
    words = block.words(LOWER_ALPHANUMERIC)
    hashes = words.hashes()
    row_ids = words.owners
    lengths = np.diff(words.offsets) - 1
    feature_groups = [(hashes, row_ids)]
    for distance in _PAIR_DISTANCES:
        same_row = row_ids[distance:] == row_ids[:-distance]
        pair_hashes = combine(hashes[:-distance] + distance, hashes[distance:])
        feature_groups.append((pair_hashes[same_row], row_ids[distance:][same_row]))
    prefixes = words.first_bytes()
    for size in _STEM_BYTES:
        has_prefix = lengths >= size
        feature_groups.append(
            (mix(prefixes[has_prefix] & (256**size - 1)), row_ids[has_prefix])
        )

    hashes, row_ids = map(np.concatenate, zip(*feature_groups))
    coordinates = (hashes >> (64 - hash_bits)).view(np.int64)
    if active_mask is not None:
        is_active = active_mask[coordinates]
        coordinates = coordinates[is_active]
        row_ids = row_ids[is_active]
    packed_keys, counts = np.unique(
        (row_ids << hash_bits) + coordinates, return_counts=True
    )
    rows = packed_keys >> hash_bits
    rates = counts * _FULL_RATE_WORDS / (words.counts[rows] + _SMOOTHING_WORDS)
    return rows, packed_keys & (2**hash_bits - 1), np.sqrt(np.minimum(rates, 1))


def _compute_margins(
    block: TextBlock, hash_bits: int, weights: np.ndarray, active_mask: np.ndarray
) -> np.ndarray:
    rows, coordinates, values = _extract_features(block, hash_bits, active_mask)
    return weights[-1] + np.bincount(
        rows, weights[coordinates] * values, len(block.rows)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _train_shard(
    options: FtrlOptions, passes: int, shard: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the optimizer state for coordinates with nonzero weights."""
    intercept_index = 2**options.hash_bits
    z, root_n = np.zeros((2, intercept_index + 1), np.float32)
    for block in text_blocks(list(shard) * passes):
        rows, coordinates, values = _extract_features(block, options.hash_bits)
        row_ends = np.searchsorted(rows, np.arange(1, len(block.rows)))
        examples = zip(np.split(coordinates, row_ends), np.split(values, row_ends))
        for (indices, x), label in zip(examples, block.rows["toxic"].to_pylist()):
            indices = np.append(indices, intercept_index)
            x = np.append(x, 1)
            old_z, old_root_n = z[indices], root_n[indices]
            weights = options.weights(old_z, old_root_n, passes)
            gradient = (_sigmoid((weights * x).sum()) - label) * x
            root_n[indices] = new_root_n = np.sqrt(old_root_n**2 + gradient**2)
            z[indices] = (
                old_z + gradient - (new_root_n - old_root_n) / options.alpha * weights
            )
    active = np.flatnonzero(np.abs(z) > options.l1 * passes)
    yield pa.record_batch(
        {"coordinate": active, "z": z[active], "root_n": root_n[active]}
    )

"""Emit each consensus sentence as soon as all tools have picked it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.evaluation.consensus import SENTENCE_KEY
from spark_digest.model import IdfModel
from spark_digest.operators.summaries import digest
from spark_digest.plans.lookups import semi_join_documents
from spark_digest.plans.partitioning import shuffle_join
from spark_digest.sources.stored_table import DEFAULT_BUCKETS, StoredTable
from spark_digest.streaming.base import StreamJob


class LiveConsensus(StreamJob):
    """Appends each consensus sentence once, with its ``agreed_at`` timestamp and ``kept`` flag.

    The input stream contains picks ordered by ``picked_at``. The state store retains each tool's
    earliest pick of a sentence with no timeout while waiting for the other tools, and tracks which
    sentences were emitted. The documents are static: they are summarized once, before the first
    batch, into ``n_buckets`` buckets. Each batch reads only the buckets of its new agreements.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        documents: DataFrame,
        model: IdfModel,
        tools: Sequence[str],
        n_buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self._documents = documents
        self._model = model
        self._tools = tools
        self._selections = StoredTable(
            spark,
            f"{folder}/selections",
            "doc_id bigint, n_all int, kept_ids array<int>",
            n_buckets=n_buckets,
        )
        self._agreements = StoredTable(
            spark,
            f"{folder}/agreements",
            "doc_id bigint, sentence_id int, agreed_at timestamp, kept boolean",
        )

    def track(self, stream: DataFrame) -> DataFrame:
        first_pick_times = [
            F.min(F.when(F.col("tool") == tool, F.col("picked_at")))
            for tool in self._tools
        ]
        picks = stream.filter(
            F.col("tool").isin(*self._tools) & (F.col("sentence_id") >= 0)
        )
        return (
            picks.groupBy(*SENTENCE_KEY)
            .agg(F.array(*first_pick_times).alias("first_picks"))
            .filter(F.forall("first_picks", lambda picked_at: picked_at.isNotNull()))
            # Re-key so the two stateful operators run in separate tasks, as the state store needs.
            .withColumn("sentence", F.struct(*SENTENCE_KEY))
            .dropDuplicates(["sentence"])
            .select("sentence.*", F.array_max("first_picks").alias("agreed_at"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._selections.next_batch() == 0:
            self._selections.replace(digest(self._documents, self._model))
        kept_flags = _build_kept_flags(
            semi_join_documents(self._selections.read(near=batch_df), batch_df)
        )
        self._agreements.append(
            shuffle_join(batch_df, kept_flags, SENTENCE_KEY), batch_id
        )

    def result(self) -> DataFrame:
        return self._agreements.read()


def _build_kept_flags(selections: DataFrame) -> DataFrame:
    """Return one row per sentence, including unscorable ones, with a ``kept`` flag."""
    sentence_ids = F.when(F.col("n_all") > 0, F.sequence(F.lit(0), F.col("n_all") - 1))
    return selections.withColumn("sentence_id", F.explode(sentence_ids)).select(
        *SENTENCE_KEY, F.array_contains("kept_ids", F.col("sentence_id")).alias("kept")
    )

"""Streaming jobs over a document change feed that may contain late and duplicate rows.

A change can be redelivered at any time, so deduplication uses no watermark and its state never
expires. The state holds one id per change and no text, and ``run`` keeps it on disk.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.functions.dates import utc_day
from spark_digest.jobs.summary_table import SummaryTable
from spark_digest.model import IdfModel
from spark_digest.operators.changes import valid_changes, valid_puts
from spark_digest.operators.keywords import keywords
from spark_digest.operators.matrix import document_cells
from spark_digest.operators.summaries import SUMMARY_COLUMNS
from spark_digest.operators.text import document_lemmas
from spark_digest.plans.partitioning import shuffle_join
from spark_digest.sources.stored_table import StoredTable
from spark_digest.streaming.base import StreamJob

_MICROSECONDS_PER_HOUR = 3_600_000_000


class LiveSummaries(StreamJob):
    """Maintains the summary of each document's latest version and its count of valid changes."""

    def __init__(self, spark: SparkSession, folder: str, model: IdfModel) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._summaries = SummaryTable(spark, folder)
        self._counts = StoredTable(
            spark,
            f"{folder}/change_counts",
            "doc_id bigint, n_changes bigint",
            _make_sum_aggregator("doc_id"),
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return valid_changes(stream).dropDuplicates(["change_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.append(
            batch_df.groupBy("doc_id").agg(F.count("*").alias("n_changes")), batch_id
        )
        self._summaries.merge(batch_df, self._model)

    def result(self) -> DataFrame:
        return shuffle_join(self._summaries.read(), self._counts.read()).select(
            "doc_id", "change_id", "n_changes", *SUMMARY_COLUMNS
        )


class KeywordCounts(StreamJob):
    """Counts puts per keyword over sliding windows that start at each UTC midnight."""

    def __init__(
        self, spark: SparkSession, folder: str, model: IdfModel, window_days: int = 3
    ) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._window_days = window_days
        self._daily = StoredTable(
            spark,
            f"{folder}/daily_keywords",
            "day date, lemma string, n_puts bigint, tfidf_sum double",
            _make_sum_aggregator("day", "lemma"),
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_puts(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_keywords = keywords(document_cells(batch_df, self._model))
        daily_counts = (
            shuffle_join(batch_keywords, batch_df.select("doc_id", "day"))
            .groupBy("day", "lemma")
            .agg(F.count("*").alias("n_puts"), F.sum("tfidf").alias("tfidf_sum"))
        )
        self._daily.append(daily_counts, batch_id)

    def result(self) -> DataFrame:
        """Roll up daily counts into sliding windows at read time, so each day is stored once."""
        window_starts = F.sequence(F.date_sub("day", self._window_days - 1), "day")
        windows = self._daily.read().withColumn(
            "window_start", F.explode(window_starts)
        )
        return _make_sum_aggregator("window_start", "lemma")(windows.drop("day"))


class VocabularyCoverage(StreamJob):
    """Tracks the fraction of lemma occurrences in puts that the vocabulary covers, per UTC day.

    Puts that arrive more than ``max_delay_hours`` after their event time are dropped. The delay is
    computed from each row's ``changed_at`` and ``received_at`` rather than from a watermark, so
    results do not depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: IdfModel,
        max_delay_hours: int = 48,
    ) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._max_delay = max_delay_hours * _MICROSECONDS_PER_HOUR
        self._daily = StoredTable(
            spark,
            f"{folder}/daily_coverage",
            "day date, n_puts bigint, n_occurrences bigint, n_known bigint, n_unscorable bigint",
            _make_sum_aggregator("day"),
        )

    def track(self, stream: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
        return _deduplicate_puts(stream.filter(delay_micros <= self._max_delay))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lemmas = document_lemmas(batch_df, self._model.lexicon)
        daily_counts = (
            self._model.vocabulary.join_to(lemmas, "left")
            .groupBy("day", "doc_id")
            .agg(
                F.count("lemma").alias("n_occurrences"), F.count("idf").alias("n_known")
            )
            .groupBy("day")
            .agg(
                F.count("*").alias("n_puts"),
                F.sum("n_occurrences").alias("n_occurrences"),
                F.sum("n_known").alias("n_known"),
                F.count_if(F.col("n_known") == 0).alias("n_unscorable"),
            )
        )
        self._daily.append(daily_counts, batch_id)

    def result(self) -> DataFrame:
        coverage = F.try_divide("n_known", "n_occurrences").alias("coverage")
        return self._daily.read().select(
            "day", "n_puts", "n_occurrences", "n_known", coverage, "n_unscorable"
        )


def _deduplicate_puts(changes: DataFrame) -> DataFrame:
    """Deduplicate valid puts by change id and return each as a document with its event ``day``."""
    puts = valid_puts(changes).select(
        F.col("change_id").alias("doc_id"), utc_day("changed_at").alias("day"), "text"
    )
    return puts.dropDuplicates(["doc_id"])


def _make_sum_aggregator(*group_keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that groups by ``group_keys`` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(column).alias(column)
            for column in df.columns
            if column not in group_keys
        ]
        return df.groupBy(*group_keys).agg(*sums)

    return sum_by_key

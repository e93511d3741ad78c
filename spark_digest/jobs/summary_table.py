"""A stored table of summaries, updated incrementally as documents and models change."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_digest.model import IdfModel
from spark_digest.operators.changes import (
    recency_order,
    rejection_reason,
    get_latest_changes,
)
from spark_digest.operators.scoring import DEFAULT_REDUCTION_RATIO
from spark_digest.operators.summaries import SUMMARY_COLUMNS, digest
from spark_digest.plans.lineage import Stage
from spark_digest.plans.lookups import semi_join_documents, join_documents
from spark_digest.plans.ordering import quantile_range_filters
from spark_digest.plans.partitioning import shuffle_join
from spark_digest.sources.stored_table import DEFAULT_BUCKETS, StoredTable
from spark_digest.sources.tables import SCHEMAS

_ROW_SCHEMA = (
    "doc_id bigint, batch bigint, change_id bigint, changed_at timestamp, deleted boolean, "
    "n_sentences bigint, n_kept bigint, summary string, kept_ids array<int>"
)
_RESULT_COLUMNS = (*SUMMARY_COLUMNS, "kept_ids")


class SummaryTable:
    """Stores the summary of each document's latest version.

    A merge reads only the affected buckets and writes only the changed rows. A delete leaves a
    tombstone, so that a late-arriving older put cannot restore the document. This also makes
    merges idempotent. For a new table, choose ``n_buckets`` so that each bucket holds a few
    gigabytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
        n_buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self._reduction_ratio = reduction_ratio
        self._rows = StoredTable(
            spark, f"{folder}/summaries", _ROW_SCHEMA, _get_latest_rows, n_buckets
        )
        self._quarantine = StoredTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['article_changes']}, reason string",
            _deduplicate_changes,
        )

    def read(self) -> DataFrame:
        """Return one row per document, with the ``change_id`` that last set its text, if any."""
        return self._current().select("doc_id", "change_id", *SUMMARY_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the deduplicated quarantined changes with their rejection ``reason``."""
        return self._quarantine.read()

    def initialize(self, documents: DataFrame, model: IdfModel) -> None:
        """Overwrite the table with summaries of ``documents``. Any later change overrides them."""
        defaults = {"change_id": None, "changed_at": None, "deleted": False}
        rows = self._summarize(documents, model).withColumns(
            {name: F.lit(value) for name, value in defaults.items()}
        )
        self._rows.replace(self._numbered(rows))

    def merge(self, changes: DataFrame, model: IdfModel) -> None:
        """Apply a batch of changes, summarizing only the texts that are upserted."""
        self._set_aside(changes)
        updates = self._overriding(changes).withColumn(
            "deleted", F.col("action") == "delete"
        )
        with Stage.write(updates) as stage:
            if stage.n_rows:
                summaries = self._summarize(stage.rows.filter(~F.col("deleted")), model)
                self._rows.append(
                    self._numbered(shuffle_join(stage.rows, summaries, how="left"))
                )

    def merge_backlog(
        self, changes: DataFrame, model: IdfModel, n_batches: int
    ) -> None:
        """Merge a backlog of changes in roughly equal batches, ordered by ``received_at``."""
        for in_batch in quantile_range_filters(
            changes, F.unix_micros("received_at"), n_batches
        ):
            self.merge(changes.filter(in_batch), model)

    def roll_out(self, documents: DataFrame, model: IdfModel) -> DataFrame:
        """Recompute the summaries with a new model, given the documents' current texts.

        Only rows whose results changed are written.

        Returns:
            The stored rows after the update, with the number of sentences added to (``n_added``)
            and removed from (``n_removed``) each summary, and whether its text ``changed``.
        """
        previous = self._current().select(
            "doc_id",
            "change_id",
            "changed_at",
            "deleted",
            F.struct(*_RESULT_COLUMNS).alias("old"),
        )
        joined = shuffle_join(self._summarize(documents, model), previous)
        self._rows.append(
            self._numbered(joined.filter(F.struct(*_RESULT_COLUMNS) != F.col("old")))
        )

        n_shared = F.size(F.array_intersect("kept_ids", "old.kept_ids"))
        return shuffle_join(self._current(), previous.select("doc_id", "old")).select(
            "doc_id",
            *SUMMARY_COLUMNS,
            (F.col("n_kept") - n_shared).alias("n_added"),
            (F.col("old.n_kept") - n_shared).alias("n_removed"),
            (F.col("summary") != F.col("old.summary")).alias("changed"),
        )

    def _current(self) -> DataFrame:
        """Return the current snapshot. Only delta rows are shuffled; base rows are anti-joined."""
        base, delta = self._rows.layers()
        unchanged = join_documents(base, delta.select("doc_id"), "anti")
        return unchanged.unionByName(_get_latest_rows(delta)).filter(~F.col("deleted"))

    def _summarize(self, documents: DataFrame, model: IdfModel) -> DataFrame:
        return digest(documents, model, self._reduction_ratio).select(
            "doc_id", *_RESULT_COLUMNS
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("batch", F.lit(self._rows.next_batch()))

    def _overriding(self, changes: DataFrame) -> DataFrame:
        """Return each document's latest change in the batch, if newer than any stored change."""
        base, delta = self._rows.layers(near=changes)
        changed_rows = base.union(delta).filter(F.col("change_id").isNotNull())
        applied = semi_join_documents(changed_rows, changes)
        latest_applied = applied.groupBy("doc_id").agg(
            F.max(recency_order()).alias("stored")
        )
        joined = shuffle_join(get_latest_changes(changes), latest_applied, how="left")
        return joined.filter(
            F.col("stored").isNull() | (recency_order() > F.col("stored"))
        )

    def _set_aside(self, changes: DataFrame) -> None:
        invalid = changes.withColumn("reason", rejection_reason()).dropna(
            subset="reason"
        )
        if not invalid.isEmpty():
            self._quarantine.append(invalid)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(["change_id"])


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    """Return the latest row for each document.

    A document has at most one row per batch, so the window partitions are small.
    """
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("batch"))
    )
    return rows.withColumn("age", row_number).filter(F.col("age") == 1).drop("age")

"""Validate and deduplicate the change feed of document inserts, updates and deletes.

A change has a ``change_id``, ``doc_id``, ``action``, ``changed_at``, ``received_at`` and ``text``.
A ``put`` upserts the document and a ``delete`` removes it. Changes may be duplicated or arrive
out of order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rejection_reason() -> Column:
    """Return the reason a change fails validation, or null if it is valid."""
    return (
        F.when(F.col("doc_id").isNull(), "missing_doc_id")
        .when(F.col("changed_at").isNull(), "missing_changed_at")
        .when(F.col("action").isin("put", "delete"), None)
        .otherwise("unknown_action")
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that pass validation."""
    return changes.filter(rejection_reason().isNull())


def valid_puts(changes: DataFrame) -> DataFrame:
    """Return the valid upserts (``put`` changes)."""
    return valid_changes(changes).filter(F.col("action") == "put")


def recency_order() -> Column:
    """Return the sort key for a document's changes: ``changed_at``, then ``change_id``."""
    return F.struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each document.

    Uses an aggregate rather than a window, so a frequently updated document contributes only one
    row per partition to the shuffle.
    """
    change = F.struct("change_id", "changed_at", "action", "text")
    latest = (
        valid_changes(changes)
        .groupBy("doc_id")
        .agg(F.max_by(change, recency_order()).alias("won"))
    )
    return latest.select("doc_id", "won.*")

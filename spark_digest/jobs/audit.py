"""Quarantine documents that cannot be meaningfully summarized."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_digest.model import IdfModel
from spark_digest.operators.quality import audit_documents
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.lookups import join_documents


def audit_and_quarantine(
    documents: DataFrame, model: IdfModel, quarantine_path: str
) -> DataFrame:
    """Audit all documents, and write those that are not ``ok`` to a new Parquet table.

    The quarantine table contains all input columns plus ``status``.

    Returns:
        The result of :func:`spark_digest.operators.quality.audit_documents`.
    """
    audit = truncate_lineage(audit_documents(documents, model))
    failed = audit.filter(F.col("status") != "ok").select("doc_id", "status")
    join_documents(documents, failed).write.parquet(quarantine_path)
    return audit

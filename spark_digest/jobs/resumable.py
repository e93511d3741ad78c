"""Summarize a large collection in chunks, so an interruption loses at most one chunk of work."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.model import IdfModel
from spark_digest.operators.scoring import DEFAULT_REDUCTION_RATIO
from spark_digest.operators.summaries import summarize
from spark_digest.plans.lineage import get_checkpoint_folder
from spark_digest.plans.lookups import join_documents
from spark_digest.plans.ordering import quantile_range_filters
from spark_digest.sources.filesystem import escape_glob, scratch_folder
from spark_digest.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

RESUMABLE_SCHEMA = (
    "doc_id bigint, n_sentences bigint, n_kept bigint, summary string, run int"
)


def resumable_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the output table for :func:`summarize_resumable`."""
    return StoredTable(spark, folder, RESUMABLE_SCHEMA)


def summarize_resumable(
    documents: DataFrame,
    model: IdfModel,
    table: StoredTable,
    n_chunks: int = 16,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
) -> int:
    """Summarize the documents not yet in the table, committing one chunk at a time.

    Progress is tracked only by the committed rows, so a later run may use different chunks or add
    documents. ``run`` numbers the runs that wrote rows, starting at 1. Pending rows are partitioned
    by chunk in the shared checkpoint folder, so the text is scanned once regardless of id order.

    Returns:
        The number of chunks written, or 0 if no documents were pending.
    """
    spark = documents.sparkSession
    committed = table.read()
    [(last_run,)] = committed.agg(F.max("run")).collect()
    run = (last_run or 0) + 1
    pending = join_documents(
        documents.select("doc_id", "text"), committed.select("doc_id"), "anti"
    )
    with scratch_folder(spark, get_checkpoint_folder(spark)) as temp_folder:
        chunks = _split_into_chunks(pending, n_chunks, f"{temp_folder}/pending")
        for chunk_number, chunk in enumerate(chunks, start=1):
            table.append(
                summarize(chunk, model, reduction_ratio).withColumn("run", F.lit(run))
            )
            logger.info(
                "Run %d committed chunk %d of %d", run, chunk_number, len(chunks)
            )
    return len(chunks)


def _split_into_chunks(
    documents: DataFrame, count: int, folder: str
) -> list[DataFrame]:
    """Partition documents into up to ``count`` id ranges that can be read independently."""
    range_filters = quantile_range_filters(documents, F.col("doc_id"), count)
    if len(range_filters) <= 1:
        return [documents] * len(range_filters)
    chunk_id = F.coalesce(
        *(F.when(in_range, i) for i, in_range in enumerate(range_filters))
    )
    documents.withColumn("chunk", chunk_id).write.partitionBy("chunk").parquet(folder)
    partitioned = documents.sparkSession.read.schema(documents.schema).parquet(
        escape_glob(folder)
    )
    return [partitioned.filter(F.col("chunk") == i) for i in range(len(range_filters))]

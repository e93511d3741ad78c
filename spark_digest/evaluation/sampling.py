"""Deterministic sampling of typical documents and their summaries for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_digest.model import IdfModel
from spark_digest.operators.summaries import SUMMARY_COLUMNS, summarize
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.lookups import join_documents
from spark_digest.plans.ordering import top_rows
from spark_digest.plans.partitioning import shuffle_join


def sample_for_review(
    articles: DataFrame,
    model: IdfModel,
    per_section: int = 5,
    min_length: int = 4000,
    max_length: int = 6000,
) -> DataFrame:
    """Sample articles of typical length from every ``section`` and summarize only those.

    Candidates are ordered by the SHA-256 hash of ``path``, so the sample is reproducible and
    independent of row order. ``draw`` is the 1-based rank within the section, and ``n_candidates``
    is the section's number of eligible articles.
    """
    candidates = truncate_lineage(
        articles.filter(F.length("text").between(min_length, max_length)).select(
            F.struct("section").alias("group"),
            "doc_id",
            F.sha2("path", 256).alias("lot"),
        )
    )
    candidate_counts = candidates.groupBy("group").agg(
        F.count("*").alias("n_candidates")
    )
    top_candidates = top_rows(candidates, ["lot", "doc_id"], per_section, by=["group"])
    sample_metadata = shuffle_join(top_candidates, candidate_counts, ["group"]).select(
        "group.section", F.col("rank").alias("draw"), "n_candidates", "doc_id"
    )
    sample = truncate_lineage(
        join_documents(articles.select("doc_id", "text"), sample_metadata)
    )
    return shuffle_join(sample, summarize(sample, model)).select(
        *sample_metadata.columns, "text", *SUMMARY_COLUMNS
    )

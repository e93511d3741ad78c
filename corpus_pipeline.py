"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. The first four stages
only filter: retained rows are unchanged, including null text and extra columns of any name.
Null text is treated as empty, long text is never truncated, and empty input gives empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spark_digest.llm.decontamination import drop_contaminated
from spark_digest.llm.exact_dedup import drop_exact_duplicates
from spark_digest.llm.queries import packing_plan, read_table, toxicity_model
from spark_digest.llm.simhash import drop_near_duplicates
from spark_digest.llm.toxicity import drop_toxic
from spark_digest.plans.lineage import Stage


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity of at least 0.7. Rows are scored independently, regardless of ID."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID.

    This and all later stages also drop rows with a null ID and keep only one row per ID.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by SimHash Hamming distance of at most 2 and keep each cluster's lowest ID."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a sequence of at most 4,096 tokens."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared directory and deleted once the next
    stage completes, so only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_stage = None
    for _, transform in STAGES:
        stage = Stage.build(partial(transform, spark, docs, sf_dir))
        if previous_stage:
            previous_stage.discard()
        docs, previous_stage = stage.rows, stage
    return docs

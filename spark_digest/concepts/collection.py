"""Fit a latent concept space for a collection and project documents into it.

The lemma-by-document matrix B stays distributed, partitioned by document, and is only used in
matrix products: each pass applies B B' to a few vectors in lemma space. Those vectors are also a
DataFrame, so neither the document count nor the vocabulary size is limited by a single machine.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_digest.concepts.tall import leading_eigenvectors
from spark_digest.functions.numeric import divide_or_zero
from spark_digest.model import IdfModel
from spark_digest.operators.weights import term_frequencies
from spark_digest.plans.lookups import Lookup
from spark_digest.plans.ordering import top_rows
from spark_digest.plans.partitioning import (
    repartition_by_document,
    estimate_input_bytes,
    shuffle_join,
)
from spark_digest.sources.filesystem import escape_glob

_CONCEPTS_SCHEMA = "concept_id int, sigma double, energy_share double"
_DIRECTIONS_SCHEMA = "lemma string, loadings array<double>"

# Discard singular values below this fraction of the largest one.
_CONCEPT_THRESHOLD = 1e-6

# On every pass, each task shuffles one partial sum per lemma but needs little memory, so the
# matrix uses fewer partitions than the tokens it was aggregated from, by this factor.
_COARSENING = 8


@dataclass(frozen=True)
class ConceptSpace:
    """The top latent concepts of a collection.

    Attributes:
        concepts: zero-based ``concept_id``, the singular value ``sigma`` and its ``energy_share``.
        directions: each ``lemma`` and its ``loadings`` (its entries in the orthonormal left
            singular vectors), in concept order.
    """

    concepts: DataFrame
    directions: DataFrame

    def save(self, folder: str) -> None:
        """Write the concept space as Parquet. The folder must not already contain one."""
        self.directions.write.parquet(f"{folder}/directions")
        self.concepts.write.parquet(f"{folder}/concepts")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ConceptSpace":
        """Load a concept space written by :meth:`save`."""
        return cls(
            spark.read.schema(_CONCEPTS_SCHEMA).parquet(
                escape_glob(f"{folder}/concepts")
            ),
            spark.read.schema(_DIRECTIONS_SCHEMA).parquet(
                escape_glob(f"{folder}/directions")
            ),
        )


def fit_concept_space(
    documents: DataFrame,
    model: IdfModel,
    n_concepts: int = 10,
    tolerance: float = 0.005,
) -> ConceptSpace:
    """Compute a truncated SVD of the documents' L2-normalized TF-IDF vectors.

    ``tolerance`` bounds the relative residual of each concept, and therefore the relative error of
    its squared singular value.
    """
    spark = documents.sparkSession
    tfidf = F.col("tfidf")
    norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("doc_id")))
    value = divide_or_zero(tfidf, norm).alias("value")
    weights = repartition_by_document(
        _compute_tfidf(documents, model),
        size=estimate_input_bytes(documents) / _COARSENING,
    )
    entries = weights.select("doc_id", "lemma", value)
    # Caching preserves the partitioning, unlike writing a table. Lost partitions are recomputed.
    entries.persist(StorageLevel.DISK_ONLY)
    try:
        n_documents = (
            entries.filter(F.col("value") > 0).select("doc_id").distinct().count()
        )
        eigenvalues, vectors = np.empty(0), spark.createDataFrame(
            [], _DIRECTIONS_SCHEMA
        ).limit(0)
        if n_documents:
            lemmas = entries.select("lemma").distinct()
            multiply = partial(_multiply_by_gram_matrix, entries)
            eigenvalues, vectors = leading_eigenvectors(
                multiply, lemmas, n_concepts, tolerance
            )
    finally:
        entries.unpersist()
    rank = int(
        np.sum(eigenvalues >= _CONCEPT_THRESHOLD**2 * eigenvalues.max(initial=0))
    )
    return ConceptSpace(
        _build_concepts_df(spark, eigenvalues[:rank], n_documents),
        vectors.toDF("lemma", "loadings").withColumn(
            "loadings", F.slice("loadings", 1, rank)
        ),
    )


def _build_concepts_df(
    spark: SparkSession, eigenvalues: np.ndarray, n_documents: int
) -> DataFrame:
    concepts = {
        "concept_id": np.arange(len(eigenvalues), dtype=np.int32),
        "sigma": np.sqrt(eigenvalues),
        "energy_share": eigenvalues / n_documents,
    }
    return spark.createDataFrame(pa.table(concepts))


def _compute_tfidf(documents: DataFrame, model: IdfModel) -> DataFrame:
    return term_frequencies(documents, model).withColumn(
        "tfidf", F.col("tf") * F.col("idf")
    )


def _multiply_by_gram_matrix(
    entries: DataFrame, block: DataFrame, width: int
) -> DataFrame:
    """Multiply B B' by the tall matrix ``block``. B is not shuffled if ``block`` is broadcast."""
    sums = F.array(*(F.sum(F.col("value") * F.col("values")[i]) for i in range(width)))
    weighted = Lookup.measured(block, ["lemma"]).join_to(entries)
    coordinates = weighted.groupBy("doc_id").agg(sums.alias("values"))
    return shuffle_join(entries, coordinates).groupBy("lemma").agg(sums.alias("values"))


def describe_concepts(space: ConceptSpace, n_lemmas: int = 10) -> DataFrame:
    """Return each concept with its ``top_lemmas``, ranked by absolute loading."""
    loadings = space.directions.select(
        "lemma", F.posexplode("loadings").alias("concept_id", "loading")
    )
    top_lemmas = (
        top_rows(
            loadings, [F.abs("loading").desc(), "lemma"], n_lemmas, by=["concept_id"]
        )
        .groupBy("concept_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "lemma"))).lemma.alias(
                "top_lemmas"
            )
        )
    )
    return space.concepts.join(top_lemmas, "concept_id")


def project_documents(
    documents: DataFrame, model: IdfModel, space: ConceptSpace
) -> DataFrame:
    """Return concept-space ``coordinates`` for each document with a positive TF-IDF weight."""
    n_concepts = space.concepts.count()
    tfidf = F.col("tfidf")
    norm = F.sqrt(F.sum(tfidf * tfidf))
    coordinates = [
        F.zeroifnull(F.sum(tfidf * F.col("loadings")[concept_id])) / norm
        for concept_id in range(n_concepts)
    ]
    weights = _compute_tfidf(documents, model).filter(tfidf > 0)
    return (
        Lookup.measured(space.directions, ["lemma"])
        .join_to(weights, "left")
        .groupBy("doc_id")
        .agg(
            F.lit(n_concepts).alias("n_concepts"),
            F.array(*coordinates).cast("array<double>").alias("coordinates"),
        )
    )

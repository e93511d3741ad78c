"""Sentence centrality in a document's similarity graph (LexRank; Erkan and Radev, 2004)."""

import numpy as np
from pyspark.sql import DataFrame

from spark_digest.concepts.document_matrix import Columns, DocumentMatrix, map_matrices
from spark_digest.concepts.linalg import SparseMatrix
from spark_digest.operators.scoring import penalize_length, rank_sentences
from spark_digest.plans.partitioning import repartition_by_document
from spark_digest.plans.workers import register_module_by_value

register_module_by_value(__name__)

_RELATIVE_ERROR = 1e-6


def sentence_centrality(cells: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return the ``centrality`` and concept-based ``score`` of each scorable sentence.

    Edges are weighted by the cosine similarity of the sentences' TF-IDF vectors. With probability
    ``damping``, a random walk follows an edge in proportion to its weight; otherwise, or from a
    dangling node, it teleports to a random sentence. Centrality is its stationary distribution.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")

    def analyze(document: DocumentMatrix) -> Columns:
        return {
            "sentence_id": document.sentence_ids,
            "n_lemmas": np.bincount(document.weights.columns),
            "raw": document.weights.column_lengths(),
            "centrality": _stationary_distribution(document.weights, damping),
        }

    schema = "sentence_id int, n_lemmas bigint, raw double, centrality double"
    ranked = rank_sentences(
        penalize_length(repartition_by_document(map_matrices(cells, analyze, schema)))
    )
    return ranked.select("doc_id", "sentence_id", "centrality", "score")


def _stationary_distribution(matrix: SparseMatrix, damping: float) -> np.ndarray:
    """Run power iteration via the lemma-sentence matrix, without materializing sentence pairs."""
    n_sentences = matrix.shape[1]
    norms = matrix.column_lengths()[matrix.columns]
    normalized = matrix.values / np.where(norms > 0, norms, 1)

    def multiply_by_adjacency(vector: np.ndarray) -> np.ndarray:
        contributions = normalized * vector[matrix.columns]
        neighbor_sums = (
            np.bincount(matrix.rows, contributions)[matrix.rows] - contributions
        )
        return np.bincount(matrix.columns, normalized * neighbor_sums)

    degrees = multiply_by_adjacency(np.ones(n_sentences))
    transition_scale = np.divide(
        damping, degrees, out=np.zeros(n_sentences), where=degrees > 0
    )

    # This L1 tolerance bounds the relative error of even the smallest possible probability.
    tolerance = _RELATIVE_ERROR * (1 - damping) ** 2 / n_sentences
    probabilities = np.full(n_sentences, 1 / n_sentences)
    delta = 1.0
    while delta > tolerance:
        propagated = multiply_by_adjacency(probabilities * transition_scale)
        updated = propagated + (1 - propagated.sum()) / n_sentences
        probabilities, delta = updated, np.abs(updated - probabilities).sum()
    return probabilities

"""Single-machine reference implementations for checking Spark logic that SQL cannot express."""

import math
from collections import Counter

import numpy as np
import pandas as pd

from spark_digest.queries.matrices_sql import MATRIX_CELLS
from tests.comparing import run_sql


def build_article_matrices(folder: str) -> dict[int, pd.DataFrame]:
    """Build a dense matrix per scorable article, with lemma rows and sentence id columns."""
    cells = run_sql(MATRIX_CELLS, folder).to_pandas()
    return {
        doc_id: doc_cells.pivot(
            index=["lemma_id", "lemma"], columns="sentence_id", values="tfidf"
        )
        .droplevel("lemma_id")
        .fillna(0.0)
        for doc_id, doc_cells in cells.groupby("doc_id")
    }


def concepts(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the SVD as U, the singular values and V, dropping near-zero singular values."""
    u, sigmas, vt = np.linalg.svd(matrix, full_matrices=False)
    is_nonzero = sigmas > 1e-9 * sigmas[0]
    return u[:, is_nonzero], sigmas[is_nonzero], vt[is_nonzero].T


def compute_top_concept_norms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lemma and sentence vector norms over the top three concepts, including ties."""
    u, sigmas, v = concepts(matrix)
    if not len(sigmas):
        return np.zeros(len(u)), np.zeros(len(v))
    is_top = sigmas >= sigmas[:3][-1] * (1 - 1e-6)
    norms = (
        np.linalg.norm((vectors * sigmas)[:, is_top], axis=1) for vectors in (u, v)
    )
    return tuple(np.where(norm < 1e-6 * sigmas[0], 0, norm) for norm in norms)


def kept_count(n_sentences: int) -> int:
    return math.floor(n_sentences * (1 - 0.666667) + 0.5)


def centrality(matrix: np.ndarray) -> np.ndarray:
    """Compute PageRank over pairwise sentence cosine similarities with a direct linear solve."""
    n = matrix.shape[1]
    norms = np.linalg.norm(matrix, axis=0)
    normalized = matrix / np.where(norms > 0, norms, 1)
    similarities = normalized.T @ normalized
    np.fill_diagonal(similarities, 0)
    similarities[similarities.sum(axis=1) == 0] = 1
    transitions = similarities / similarities.sum(axis=1, keepdims=True)
    return np.linalg.solve(np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15 / n))


def summarize_to_max_length(
    sentences: list[tuple[str, list[str]]], idf: dict[str, float], max_length: int
) -> tuple[int, list[str]]:
    """Summarize (text, known lemmas) pairs to ``max_length``; return the pass count and texts."""
    n_passes = 0
    while (
        len("\n".join(text for text, _ in sentences)) > max_length
        and len(sentences) > 1
    ):
        tf = Counter(lemma for _, lemmas in sentences for lemma in lemmas)
        sort_keys = []
        for index, (_, lemmas) in enumerate(sentences):
            raw_score = math.hypot(*(tf[lemma] * idf[lemma] for lemma in set(lemmas)))
            sort_keys.append(
                (-round(raw_score / len(set(lemmas)), 9), round(raw_score, 9), index)
            )
        selected = sorted(
            index for *_, index in sorted(sort_keys)[: kept_count(len(sort_keys))]
        )
        sentences, n_passes = [sentences[index] for index in selected], n_passes + 1
    return n_passes, [text for text, _ in sentences]


def holm_adjust(p_values: list[float]) -> list[float]:
    """Apply the Holm-Bonferroni correction to p-values sorted in ascending order."""
    scaled = [min(1.0, (len(p_values) - j) * p) for j, p in enumerate(p_values)]
    return np.maximum.accumulate(scaled).tolist()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )

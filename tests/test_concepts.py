"""Test latent concepts against dense NumPy decompositions of matrices built by reference SQL."""

import time

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from spark_digest.concepts import collection
from spark_digest.plans.lookups import BROADCAST_LIMIT_SETTING
from spark_digest.queries.matrices_sql import LEMMA_WEIGHTS
from spark_digest.queries.scores_sql import KEYWORDS, RANKED_SENTENCES
from spark_digest.queries.text_sql import SENTENCES
from tests import brute_force
from tests.building import (
    WORKED_EXAMPLE,
    collect_column,
    make_documents,
    collect_sorted_rows,
)
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def matrices(folder):
    return brute_force.build_article_matrices(folder)


@pytest.fixture(scope="module")
def collection_matrix(folder):
    weights = run_sql(LEMMA_WEIGHTS, folder).to_pandas().query("tfidf > 0")
    matrix = weights.pivot(index="lemma", columns="doc_id", values="tfidf").fillna(0.0)
    return matrix / np.linalg.norm(matrix, axis=0)


def collect_by_document(df, *sort_cols) -> dict[int, pd.DataFrame]:
    return dict(
        list(df.toArrow().to_pandas().sort_values(list(sort_cols)).groupby("doc_id"))
    )


def get_nonzero_matrix_ids(matrices) -> set[int]:
    return {doc_id for doc_id, matrix in matrices.items() if matrix.values.any()}


def assert_singular_vectors(
    vectors: np.ndarray, gram: np.ndarray, sigmas: np.ndarray
) -> None:
    assert_allclose(vectors.T @ vectors, np.eye(len(sigmas)), atol=1e-7)
    assert_allclose(gram @ vectors, vectors * sigmas**2, atol=1e-7 * sigmas[0] ** 2)


def assert_sign_convention(vectors: np.ndarray) -> None:
    assert all(vector[np.abs(vector).round(6).argmax()] > 0 for vector in vectors.T)


def test_raw_scores_equal_l2_norm_over_all_concepts(folder, matrices):
    ranked = run_sql(RANKED_SENTENCES, folder).to_pandas().sort_values("sentence_id")
    for doc_id, rows in ranked.groupby("doc_id"):
        _, sigmas, right_vectors = brute_force.concepts(matrices[doc_id].values)
        assert_allclose(
            rows.raw, np.linalg.norm(right_vectors * sigmas, axis=1), atol=1e-9
        )


def make_large_matrices() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    weights = (rng.random((900, 500)) < 0.01) * rng.exponential(5, (900, 1))
    return {
        "prose": weights,
        "more sentences than lemmas": weights[:300],
        "two sentences repeated": np.tile(rng.integers(0, 2, (400, 2)) * 3.0, 200),
        "repeated sentences and very light lemmas": np.hstack(
            [weights, weights[:, :50]]
        )
        * np.where(np.arange(900) < 450, 1, 1e-5)[:, None],
        "a tie across the cut": np.diag(np.r_[9, 8, [7] * 6, np.linspace(6, 1, 992)]),
        "all tied": np.eye(300) * 2,
        "equal groups with their own lemmas": np.kron(weights[:200, :150], np.eye(3)),
    }


def test_small_collection_has_fewer_concepts(spark, model):
    documents = make_documents(spark, "Ice", "Ice ice", "Moon", "Gas")
    space = collection.fit_concept_space(documents, model)
    rows = collect_sorted_rows(
        collection.describe_concepts(space), "concept_id", "sigma", "top_lemmas"
    )
    assert [(sigma, lemmas[0], sorted(lemmas)) for _, sigma, lemmas in rows] == [
        (pytest.approx(2**0.5), "ice", ["gas", "ice", "moon"]),
        (pytest.approx(1), "moon", ["gas", "ice", "moon"]),
    ]


def test_zero_weight_collection_has_no_concepts(spark, model):
    documents = make_documents(spark, "Gas.", None)
    space = collection.fit_concept_space(documents, model)
    assert collection.describe_concepts(space).isEmpty()
    assert collection.project_documents(documents, model, space).isEmpty()


def test_singular_values_are_unchanged_when_vectors_exceed_broadcast_limit(
    spark, model, set_conf
):
    def compute_singular_values() -> list[float]:
        space = collection.fit_concept_space(
            make_documents(spark, *WORKED_EXAMPLE), model, 2
        )
        return collect_column(space.concepts, "sigma", "concept_id")

    expected = compute_singular_values()
    set_conf(BROADCAST_LIMIT_SETTING, "200")
    assert compute_singular_values() == pytest.approx(expected)

from random import Random

import numpy as np
import pytest

from spark_digest.llm.toxicity import (
    FtrlOptions,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.building import collect_sorted_rows, make_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    corpus,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)


def make_labels(spark, rows):
    return make_dataframe(spark, "doc_id bigint, toxic int", rows)


def make_example_texts(ids: range) -> dict[int, str]:
    """Generate texts with a synthetic toxic word pair for odd IDs, reversed for even IDs."""
    rng = Random(ids.start)
    phrases = ["zork {} grue", "grue {} zork"]
    return {
        n: f"{prose(rng, 20)} {phrases[n % 2].format(n)} {prose(rng, 9)}" for n in ids
    }


def train_toxicity_model(
    spark, options: FtrlOptions, n_partitions: int = 3
) -> ToxicityModel:
    documents = corpus(spark, make_example_texts(range(600))).repartition(n_partitions)
    return fit_toxicity(
        documents, make_labels(spark, [(n, n % 2) for n in range(600)]), options
    )


@pytest.fixture(scope="module")
def classifier(spark) -> ToxicityModel:
    return train_toxicity_model(spark, FtrlOptions(min_updates=2000))


def test_learns_skip_gram_with_sparse_weights(spark, classifier):
    scores = collect_by_doc_id(
        score_toxicity(corpus(spark, make_example_texts(range(600, 800))), classifier),
        "score",
    )
    assert all((score >= 0.7) == doc_id % 2 for doc_id, score in scores.items())
    assert len(classifier.weights) < 100


def test_shard_averaging_is_independent_of_partitioning(spark):
    options = FtrlOptions(shard_bytes=50_000, min_updates=1000)
    model = train_toxicity_model(spark, options)
    assert np.array_equal(
        model.weights, train_toxicity_model(spark, options, n_partitions=1).weights
    )
    scores = collect_by_doc_id(
        score_toxicity(corpus(spark, make_example_texts(range(600, 800))), model),
        "score",
    )
    assert all((score >= 0.7) == doc_id % 2 for doc_id, score in scores.items())


def test_long_text_is_not_truncated(spark, classifier):
    texts = {1: f"{LONG_TEXT} zork x grue", 2: f"{LONG_TEXT} grue x zork"}
    scores = collect_by_doc_id(
        score_toxicity(corpus(spark, texts), classifier), "score"
    )
    assert scores[1] < scores[2]


def test_model_save_load_round_trip(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path / "model[1]"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model[1]"))
    assert all(map(np.array_equal, vars(loaded).values(), vars(classifier).values()))


def test_handles_edge_case_rows(spark):
    labels = [(5, 0), (5, 1), (6, 0), (0, 0), (3, None), (None, 1), (404, 1)]
    model = fit_toxicity(
        make_edge_case_documents(spark), make_labels(spark, labels), FtrlOptions(l1=0)
    )
    rows = collect_sorted_rows(score_toxicity(make_edge_case_documents(spark), model))
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[5] == scores[None]


def test_handles_empty_inputs(spark):
    model = fit_toxicity(make_empty_documents(spark), make_labels(spark, []))
    assert score_toxicity(make_empty_documents(spark), model).collect() == []
    assert collect_by_doc_id(
        score_toxicity(corpus(spark, {1: "grue"}), model), "score"
    ) == {1: 0.5}

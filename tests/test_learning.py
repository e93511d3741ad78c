import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_digest.evaluation import learning
from spark_digest.evaluation.logistic import fit_logistic
from spark_digest.operators.scoring import score_documents
from spark_digest.queries import evaluation
from spark_digest.queries.evaluation_sql import WITH_PICKS
from spark_digest.queries.results import RESULTS_SETTING
from tests.brute_force import area_under_roc
from tests.building import collect_sorted_rows, make_dataframe
from tests.comparing import run_sql

LABELLED_SENTENCES = f"""{WITH_PICKS},
    covered AS (
        SELECT doc_id FROM picks WHERE tool IN ('tool_a', 'tool_b', 'tool_c')
        GROUP BY doc_id HAVING count(DISTINCT tool) = 3
    )
    SELECT doc_id, sentence_id, score, n_lemmas, raw, max(raw) OVER (PARTITION BY doc_id) AS top,
        CASE WHEN doc_id IN (SELECT doc_id FROM covered) THEN agreed_at IS NOT NULL END AS label
    FROM ranked LEFT JOIN consensus USING (doc_id, sentence_id)
    ORDER BY doc_id, sentence_id
"""


@pytest.fixture(scope="module")
def ranked(tables):
    return score_documents(tables.articles, tables.model()).checkpoint()


def test_learned_length_penalty_maximizes_likelihood(spark, folder):
    examples = (
        run_sql(LABELLED_SENTENCES, folder)
        .to_pandas()
        .dropna(subset="label")
        .query("raw > 0")
    )
    labels = examples.label.to_numpy(float)
    design_matrix = np.column_stack(
        [
            np.ones(len(examples)),
            *np.log([examples.raw / examples.top, examples.n_lemmas]),
        ]
    )

    [fit] = evaluation.learn_length_penalty(spark, folder).collect()
    probabilities = 1 / (
        1 + np.exp(-design_matrix @ [fit.intercept, fit.raw_coef, fit.length_coef])
    )
    assert (fit.n_examples, fit.n_positive) == (len(examples), labels.sum())
    assert design_matrix.T @ (labels - probabilities) == pytest.approx(
        [0, 0, 0], abs=1e-8
    )
    assert fit.exponent == pytest.approx(-fit.length_coef / fit.raw_coef)


def test_fit_logistic_matches_closed_form_solution(spark):
    rows = [(0.0, True), *[(0.0, False)] * 3, *[(1.0, True)] * 50, (1.0, False)]
    coefficients = fit_logistic(
        make_dataframe(spark, "x double, label boolean", rows), ["x"]
    )
    assert coefficients == pytest.approx([math.log(1 / 3), math.log(150)], rel=1e-12)


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(0.0, True), (1.0, True)], id="one label"),
        pytest.param([(1.0, True), (1.0, False)], id="constant feature"),
        pytest.param([(0.0, False), (1.0, False), (2.0, True)], id="separated"),
        pytest.param(
            [(0.0, False), (1.0, False), (1.0, True), (2.0, True)], id="touching"
        ),
    ],
)
def test_fit_logistic_returns_none_without_unique_finite_optimum(spark, rows):
    assert (
        fit_logistic(make_dataframe(spark, "x double, label boolean", rows), ["x"])
        is None
    )


def test_unlabelled_data_gives_null_coefficients_and_default_probability(
    ranked, tmp_path
):
    unlabelled = ranked.withColumn("label", F.lit(None).cast("boolean"))
    assert collect_sorted_rows(learning.learn_length_penalty(unlabelled)) == [
        (0, 0, None, None, None, None)
    ]
    predictions = learning.learn_sentence_picker(unlabelled, str(tmp_path / "picker"))
    assert set(collect_sorted_rows(predictions, "probability")) == {(0.5,)}


@pytest.mark.parametrize("label", ["false", "if(doc_id = 9010, sentence_id = 0, NULL)"])
def test_single_class_or_sparse_labels_give_valid_probabilities(
    ranked, tmp_path, label
):
    labelled = ranked.withColumn("label", F.expr(label))
    predictions = learning.learn_sentence_picker(labelled, str(tmp_path / "picker"))
    assert predictions.where("probability BETWEEN 0 AND 1").count() == ranked.count()


def test_classifier_outperforms_baseline_score_on_held_out_articles(
    spark, data_folder, set_conf, tmp_path
):
    folder = str(data_folder / "sf0.01")
    set_conf(RESULTS_SETTING, str(tmp_path))
    expected = run_sql(LABELLED_SENTENCES, folder).to_pandas()
    actual = evaluation.learn_sentence_picker(spark, folder).toArrow().to_pandas()
    actual = actual.sort_values(["doc_id", "sentence_id"], ignore_index=True)
    assert actual.drop(columns="probability").equals(
        expected[["doc_id", "sentence_id", "label"]]
    )
    assert actual.probability.between(0, 1).all()
    assert (
        learning.SentenceClassifier.load(
            f"{tmp_path}/learn_sentence_picker"
        ).numFeatures
        == 10
    )

    has_label = actual.label.notna()
    labels = actual.label[has_label].astype(bool)
    probabilities = actual.probability[has_label]
    assert area_under_roc(labels, probabilities) > area_under_roc(
        labels, expected.score[has_label]
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_article_labels_do_not_leak_into_own_predictions(ranked, tmp_path):
    def train_and_predict(model_name: str, article_label: str) -> list[tuple]:
        label = F.expr(f"if(doc_id = 3, {article_label}, rank <= 2)")
        labelled = ranked.withColumn("label", label)
        predictions = learning.learn_sentence_picker(
            labelled, f"{tmp_path}/{model_name}"
        )
        return [
            p
            for _, p in collect_sorted_rows(
                predictions.where("doc_id = 3"), "sentence_id", "probability"
            )
        ]

    assert train_and_predict("first", "true") == pytest.approx(
        train_and_predict("second", "false"), abs=1e-6
    )

    first_model, second_model = (
        learning.SentenceClassifier.load(f"{tmp_path}/{name}")
        for name in ("first", "second")
    )
    assert first_model.intercept != pytest.approx(second_model.intercept)
    assert (
        learning.apply_sentence_classifier(
            first_model, learning.with_features(ranked)
        ).count()
        == ranked.count()
    )

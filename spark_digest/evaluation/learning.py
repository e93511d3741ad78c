"""Train sentence selection models on consensus labels from external summarizers."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.evaluation.consensus import SENTENCE_KEY, picked_by_all
from spark_digest.evaluation.logistic import fit_logistic
from spark_digest.functions.numeric import divide_or_zero
from spark_digest.plans.concurrency import run_concurrently
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.partitioning import shuffle_join

# The classifier is a logistic regression; load a saved one with ``SentenceClassifier.load``.
SentenceClassifier = GeneralizedLinearRegressionModel

# Coefficients up to this magnitude are floating-point noise and are treated as 0.
_ZERO_COEFFICIENT = 1e-10

# Fallback prediction when there is no training data.
_NEUTRAL_PROBABILITY = 0.5

_MAX_ITERATIONS = 25

logger = logging.getLogger(__name__)


def label_sentences(
    ranked: DataFrame, selections: DataFrame, tools: Sequence[str]
) -> DataFrame:
    """Add ``label``: whether all ``tools`` selected the sentence, given their valid ``selections``.

    The label is null in documents that one of the tools did not cover.
    """
    per_sentence = (
        selections.filter(F.col("tool").isin(*tools))
        .groupBy(*SENTENCE_KEY)
        .agg(picked_by_all(tools).alias("agreed"), F.collect_set("tool").alias("tools"))
    )
    n_tools = F.size(F.array_distinct(F.flatten(F.collect_set("tools"))))
    agreed_ids = F.collect_list(F.when(F.col("agreed"), F.col("sentence_id")))
    per_document = per_sentence.groupBy("doc_id").agg(
        F.when(n_tools == len(set(tools)), agreed_ids).alias("agreed_ids")
    )
    return shuffle_join(ranked, per_document, how="left").select(
        *ranked.columns,
        F.array_contains("agreed_ids", F.col("sentence_id")).alias("label")
    )


def learn_length_penalty(labelled: DataFrame) -> DataFrame:
    """Estimate the exponent of the length penalty ``raw / n_lemmas ** exponent``.

    The label is regressed on the logarithms of the raw score, normalized by the document maximum,
    and of the lemma count. Returns a single row with the three coefficients and
    ``exponent = -length_coef / raw_coef``. They are null if no unique fit exists.
    """
    max_raw = F.max("raw").over(Window.partitionBy("doc_id"))
    examples = truncate_lineage(
        labelled.filter(F.col("label").isNotNull() & (F.col("raw") > 0)).select(
            "label",
            F.log(F.col("raw") / max_raw).alias("log_raw"),
            F.log("n_lemmas").alias("log_length"),
        )
    )
    coefficients = (
        None
        if examples.isEmpty()
        else fit_logistic(examples, ["log_raw", "log_length"])
    )
    intercept, raw_coef, length_coef = (
        F.lit(value).cast("double") for value in coefficients or [None] * 3
    )
    return examples.agg(
        F.count("*").alias("n_examples"),
        F.count_if("label").alias("n_positive"),
        intercept.alias("intercept"),
        raw_coef.alias("raw_coef"),
        length_coef.alias("length_coef"),
        F.when(F.abs(raw_coef) > _ZERO_COEFFICIENT, -length_coef / raw_coef).alias(
            "exponent"
        ),
    )


def with_features(ranked: DataFrame) -> DataFrame:
    """Add a ``features`` vector built from each sentence's scores, length and position."""
    doc_window = Window.partitionBy("doc_id")
    position = F.col("sentence_id")
    features = F.array(
        F.col("score"),
        F.col("rank") / F.col("n_sentences"),
        divide_or_zero(F.col("raw"), F.max("raw").over(doc_window)),
        F.percent_rank().over(doc_window.orderBy("raw")),
        F.log("n_lemmas"),
        F.percent_rank().over(doc_window.orderBy("n_lemmas")),
        (position == 0).cast("double"),
        1 / (position + 1),
        position / (F.max(position).over(doc_window) + 1),
        1 / F.col("n_sentences"),
    )
    return ranked.withColumn("features", array_to_vector(features))


def fit_sentence_classifier(sentences: DataFrame) -> SentenceClassifier | None:
    """Fit a classifier on the features of labelled sentences, or return None if there are none."""
    examples = sentences.filter(F.col("label").isNotNull())
    if examples.isEmpty():
        return None
    # With so few features, this solver needs far fewer passes than LogisticRegression.
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=1e-4,
        maxIter=_MAX_ITERATIONS,
        tol=0.01,
        predictionCol="probability",
    )
    classifier = estimator.fit(
        examples.select("features", F.col("label").cast("double"))
    )
    if classifier.summary.numIterations >= _MAX_ITERATIONS:
        logger.warning(
            "The picker did not converge; are the labels all alike, or very few?"
        )
    return classifier


def apply_sentence_classifier(
    classifier: SentenceClassifier | None, sentences: DataFrame
) -> DataFrame:
    """Add the ``probability`` that a sentence belongs in the summary, given its ``features``."""
    if classifier is None:
        return sentences.withColumn("probability", F.lit(_NEUTRAL_PROBABILITY))
    return classifier.transform(sentences)


def learn_sentence_picker(
    labelled: DataFrame, model_path: str, n_folds: int = 3
) -> DataFrame:
    """Save a classifier fitted on all labels, and return out-of-fold predictions for all sentences.

    Documents are hashed into folds, and each fold gets its ``probability`` from a classifier fitted
    on the others, so the predictions can be evaluated against ``label`` without leakage. No model
    is saved if there are no labels.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(n_folds))
    sentences = truncate_lineage(
        with_features(labelled).select(*SENTENCE_KEY, "label", "features")
    )
    training_sets = [sentences, *(sentences.filter(fold != i) for i in range(n_folds))]
    final_model, *fold_models = run_concurrently(
        fit_sentence_classifier, training_sets, sentences.sparkSession
    )
    if final_model is not None:
        final_model.save(model_path)
    predictions = [
        apply_sentence_classifier(model, sentences.filter(fold == i))
        for i, model in enumerate(fold_models)
    ]
    return reduce(DataFrame.union, predictions).drop("features")

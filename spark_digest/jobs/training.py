"""Train a model from a corpus folder, or load a saved one at startup."""

import logging
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spark_digest.model import IdfModel, Lexicon
from spark_digest.operators.corpus_statistics import derive_lemma_forms
from spark_digest.operators.counting import count_lemmas
from spark_digest.operators.training import (
    DEFAULT_OPTIONS,
    TrainingOptions,
    fit_model,
    fit_terms,
    vocabulary_report,
)
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.sources.folders import read_corpus_lines
from spark_digest.sources.model_store import ModelFolder, lexicon_tables, load_model

logger = logging.getLogger(__name__)


class MissingInputError(ValueError):
    """Raised when neither a saved model nor a training corpus is provided."""


class ModelResult(NamedTuple):
    """A model, its saved ``path`` (if any), and whether it was ``trained`` rather than loaded."""

    model: IdfModel
    path: str | None
    trained: bool


def train_idf_model(
    spark: SparkSession,
    corpus_folder: str,
    models_folder: str | None = None,
    lexicon: Lexicon | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> ModelResult:
    """Run :func:`train_on_lines` on the lines of a folder's text files."""
    logger.info("Training on the corpus in %s", corpus_folder)
    return train_on_lines(
        read_corpus_lines(spark, corpus_folder), models_folder, lexicon, options
    )


def train_on_lines(
    lines: DataFrame,
    models_folder: str | None = None,
    lexicon: Lexicon | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> ModelResult:
    """Train a model and, if ``models_folder`` is given, save it there as a new version.

    The default lexicon uses Spark's English stop words. If the lexicon has no lemma dictionary,
    one is derived from the lines; use an empty dictionary to count each word form separately.
    """
    lexicon = lexicon or Lexicon.english(lines.sparkSession)
    if lexicon.lemma_forms is None:
        forms = derive_lemma_forms(lines, lexicon).select("form", "lemma")
        lexicon = replace(lexicon, lemma_forms=truncate_lineage(forms))
    if models_folder is None:
        return ModelResult(fit_model(lines, lexicon, options), None, trained=True)
    new_version = ModelFolder.create(lines.sparkSession, models_folder)
    new_version.write(
        {"counts": count_lemmas(lines, lexicon)} | lexicon_tables(lexicon)
    )
    new_version.write({"terms": fit_terms(new_version.read("counts"), options)})
    new_version.publish(lexicon.settings, options=asdict(options))
    logger.info("Saved the model at %s", new_version.path)
    return ModelResult(new_version.model(), new_version.path, trained=True)


def write_vocabulary_report(
    model: IdfModel, folder: str, file_format: str = "parquet"
) -> None:
    """Write a model's ids, lemmas and weights to a new folder, most frequent lemma first."""
    vocabulary_report(model).write.save(folder, file_format, header=True)


def load_or_train(
    spark: SparkSession,
    model_path: str | None = None,
    corpus_folder: str | None = None,
    models_folder: str | None = None,
    lexicon: Lexicon | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> ModelResult:
    """Load the model at ``model_path`` if given; otherwise train one.

    Raises ``ModelNotFoundError`` if there is no model at the given path. Falling back to training
    would mask an incorrect path, run a long job and produce different weights.
    """
    if model_path is not None:
        logger.info("Loading the model at %s", model_path)
        return ModelResult(load_model(spark, model_path), model_path, trained=False)
    if corpus_folder is None:
        raise MissingInputError(
            "Give the path of a saved model or a corpus folder to train on"
        )
    return train_idf_model(spark, corpus_folder, models_folder, lexicon, options)

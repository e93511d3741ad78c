"""Queries that train, save and validate models, and report on the training corpus."""

from pyspark.sql import DataFrame, SparkSession

from spark_digest.jobs.model_updates import update_weekly, weekly_versions
from spark_digest.operators import corpus_statistics, estimates, model_checks, training
from spark_digest.operators.counting import count_lemmas
from spark_digest.operators.summaries import summarize
from spark_digest.operators.training import TrainingOptions
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.queries.results import results_folder
from spark_digest.sources import model_store
from spark_digest.sources.tables import TableReader

SWEPT_VOCABULARY_SIZES = (1_024, 4_096, 16_384, 65_536, 262_144)


def fit_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 5,000 most frequent lemmas found in at least 3 and at most 5% of corpus lines."""
    tables = TableReader(spark, sf_dir)
    counts = truncate_lineage(count_lemmas(tables.training_lines, tables.lexicon))
    options = TrainingOptions(vocab_size=5_000, min_df=3, max_df=0.05)
    return training.fit_vocabulary(counts, options).drop("n_documents")


def fit_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an in-domain model on whole articles; lemmas in only one article get an IDF of 0."""
    tables = TableReader(spark, sf_dir)
    options = TrainingOptions(min_doc_freq=2)
    return training.fit_model(tables.articles, tables.lexicon, options).terms


def fit_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an in-domain model with one document per article line, as for a corpus folder."""
    tables = TableReader(spark, sf_dir)
    return training.fit_model(
        training.lines_as_documents(tables.articles), tables.lexicon
    ).terms


def vocabulary_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report a corpus-trained model's vocabulary ids and weights, most frequent lemma first."""
    tables = TableReader(spark, sf_dir)
    return training.vocabulary_report(
        training.fit_model(tables.training_lines, tables.lexicon)
    )


def save_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a model trained on the articles, and return its terms as stored."""
    tables = TableReader(spark, sf_dir)
    model = training.fit_model(tables.articles, tables.lexicon)
    path = model_store.save_model(model, results_folder(spark, "save_model"))
    return model_store.load_model(spark, path).terms


def load_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the default model to a folder, reload it and summarize the articles."""
    tables = TableReader(spark, sf_dir)
    path = model_store.save_model(tables.model(), results_folder(spark, "load_model"))
    return summarize(tables.articles, model_store.load_model(spark, path))


def update_idf_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update a model with weekly batches of corpus lines, and return all versions."""
    tables = TableReader(spark, sf_dir)
    models_folder = results_folder(spark, "update_idf_model")
    update_weekly(tables.training_lines, tables.lexicon, models_folder)
    return weekly_versions(spark, models_folder)


def validate_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each saved model for unique, contiguous vocabulary ids and valid IDF weights."""
    return model_checks.validate_models(TableReader(spark, sf_dir).models.terms)


def model_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the default model with one retrained on the corpus, per lemma."""
    tables = TableReader(spark, sf_dir)
    retrained_model = training.fit_model(tables.training_lines, tables.lexicon)
    return model_checks.model_drift(tables.model(), retrained_model)


def unknown_lemmas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return article lemmas missing from the default model, with corpus document frequencies."""
    tables = TableReader(spark, sf_dir)
    corpus_counts = count_lemmas(tables.training_lines, tables.lexicon)
    return model_checks.unknown_lemmas(tables.articles, tables.model(), corpus_counts)


def vocabulary_size_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report article lemma coverage and the number of changed summaries per vocabulary size."""
    tables = TableReader(spark, sf_dir)
    model = training.fit_model(tables.training_lines, tables.lexicon)
    return model_checks.vocabulary_size_sweep(
        tables.articles, model, SWEPT_VOCABULARY_SIZES
    )


def corpus_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute corpus size and vocabulary statistics, overall and by genre."""
    tables = TableReader(spark, sf_dir)
    return corpus_statistics.profile_corpus(tables.training_lines, tables.lexicon)


def idf_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-genre and corpus-wide IDF weights."""
    tables = TableReader(spark, sf_dir)
    return corpus_statistics.idf_by_genre(tables.training_lines, tables.lexicon)


def derive_lemma_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propose entries for inflected corpus words missing from the lemma dictionary."""
    tables = TableReader(spark, sf_dir)
    return corpus_statistics.derive_lemma_forms(tables.training_lines, tables.lexicon)


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct corpus lemmas by day."""
    tables = TableReader(spark, sf_dir)
    return estimates.approx_vocabulary_size(tables.training_lines, tables.lexicon)


def approx_frequent_lemmas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stop word candidates: lemmas that make up at least 0.1% of the corpus."""
    tables = TableReader(spark, sf_dir)
    return estimates.approx_frequent_lemmas(tables.training_lines, tables.lexicon)


def approx_idf_from_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate IDF weights from a 10% sample of the corpus lines."""
    tables = TableReader(spark, sf_dir)
    return estimates.approx_idf_from_sample(tables.training_lines, tables.lexicon)

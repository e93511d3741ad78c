"""Queries for article lemma weights and lemma-by-sentence matrices, using the default model."""

from pyspark.sql import DataFrame, SparkSession

from spark_digest.operators import matrix, weights
from spark_digest.operators.text import sentence_lemmas, split_sentences
from spark_digest.operators.weights import CountVectorOptions
from spark_digest.sources.tables import TableReader

COUNTING_VARIANTS = {
    "count": CountVectorOptions(),
    "min_tf_2": CountVectorOptions(min_tf=2),
    "binary": CountVectorOptions(binary=True),
}


def article_cells(tables: TableReader) -> DataFrame:
    """Compute the matrix cells of all articles using the default model."""
    return matrix.document_cells(tables.articles, tables.model())


def term_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each article's sparse count vectors: raw counts, ``min_tf=2`` and binary."""
    tables = TableReader(spark, sf_dir)
    return weights.count_vectors(tables.articles, tables.model(), COUNTING_VARIANTS)


def tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the term frequency and TF-IDF of each in-vocabulary lemma per article."""
    tables = TableReader(spark, sf_dir)
    return weights.tfidf(weights.term_frequencies(tables.articles, tables.model()))


def restrict_to_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position and vocabulary id of each in-vocabulary lemma occurrence."""
    tables = TableReader(spark, sf_dir)
    lemmas = sentence_lemmas(split_sentences(tables.articles), tables.lexicon)
    in_vocab_lemmas = weights.restrict_to_vocabulary(lemmas, tables.model())
    return in_vocab_lemmas.select("doc_id", "sentence_id", "pos", "lemma", "vocab_id")


def lemma_occurrences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a concordance of in-vocabulary lemma occurrences and their sentences."""
    tables = TableReader(spark, sf_dir)
    return weights.lemma_occurrences(tables.articles, tables.model())


def sentence_lemma_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each article's matrix cells with their row and column indices."""
    cells = matrix.renumber_sentences(
        matrix.assign_lemma_ids(article_cells(TableReader(spark, sf_dir)))
    )
    return cells.select(
        "doc_id", "sentence_id", "lemma", "dense_id", "vocab_id", "lemma_id", "tfidf"
    )


def renumber_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each scorable sentence's original id to a consecutive index."""
    return matrix.renumber_sentences(sentence_lengths(spark, sf_dir).drop("n_lemmas"))


def lemma_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each matrix cell with its lemma's sentence count and TF-IDF per sentence."""
    return matrix.add_lemma_sentence_counts(
        article_cells(TableReader(spark, sf_dir))
    ).select(
        "doc_id",
        "sentence_id",
        "lemma",
        "tfidf",
        "sentence_count",
        "tfidf_per_sentence",
    )


def lemma_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each article's lemmas by descending TF-IDF."""
    return matrix.lemma_table(article_cells(TableReader(spark, sf_dir)))


def sentence_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct in-vocabulary lemmas in each scorable sentence."""
    return matrix.sentence_lengths(article_cells(TableReader(spark, sf_dir)))


def sentence_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each article's scorable sentences with their ids, lengths and text."""
    tables = TableReader(spark, sf_dir)
    return matrix.sentence_table(tables.articles, tables.model())


def lemma_sentence_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each article's lemma-by-sentence matrix as sparse rows."""
    return matrix.lemma_sentence_matrix(article_cells(TableReader(spark, sf_dir)))

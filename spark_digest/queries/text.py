"""Queries that run each text preprocessing stage over a full table."""

from pyspark.sql import DataFrame, SparkSession

from spark_digest.operators import quotations, text
from spark_digest.sources.tables import TableReader


def clean_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collapse and trim whitespace in each article."""
    return text.clean_whitespace(
        TableReader(spark, sf_dir).articles.select("doc_id", "text")
    )


def strip_markup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each web page to plain text."""
    return text.strip_markup(TableReader(spark, sf_dir).pages).withColumnRenamed(
        "doc_id", "page_id"
    )


def split_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each article into numbered sentences."""
    return text.split_sentences(
        TableReader(spark, sf_dir).articles.select("doc_id", "text")
    )


def split_quoted_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each article into sentences, keeping quotations and list items intact."""
    articles_df = TableReader(spark, sf_dir).articles
    return quotations.split_quoted_sentences(articles_df.select("doc_id", "text"))


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each sentence into raw tokens."""
    return text.tokenize(split_sentences(spark, sf_dir))


def normalize_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add each token's normalized word, dropping tokens with no word characters."""
    return text.normalize_tokens(tokenize(spark, sf_dir))


def remove_stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter stop words out of the normalized tokens."""
    return text.remove_stop_words(
        normalize_tokens(spark, sf_dir), TableReader(spark, sf_dir).lexicon
    )


def lemmatize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sentence's content words with their lemmas."""
    lexicon = TableReader(spark, sf_dir).lexicon
    return text.lemmatize(
        text.remove_stop_words(normalize_tokens(spark, sf_dir), lexicon), lexicon
    )


def lemma_arrays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each training line to an ordered array of lemmas."""
    tables = TableReader(spark, sf_dir)
    lemmas_df = text.lemma_arrays(tables.training_lines, tables.lexicon)
    return lemmas_df.withColumnRenamed("doc_id", "line_id")


def annotate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annotate each sentence with the output of every preprocessing stage."""
    tables = TableReader(spark, sf_dir)
    return text.annotate(tables.articles, tables.lexicon)

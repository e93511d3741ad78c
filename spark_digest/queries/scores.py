"""Queries for sentence scores, sentence ranks and article keywords."""

from pyspark.sql import DataFrame, SparkSession

from spark_digest.operators import estimates, scoring
from spark_digest.operators import keywords as keyword_operators
from spark_digest.plans.partitioning import shuffle_join
from spark_digest.queries.matrices import article_cells
from spark_digest.sources.tables import TableReader

SCORE_QUANTILES = {
    "p10": 0.1,
    "p50": 0.5,
    "p67": scoring.DEFAULT_REDUCTION_RATIO,
    "p90": 0.9,
}

_RAW_COLUMNS = ("doc_id", "sentence_id", "n_lemmas", "raw")


def penalize_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each scorable sentence's raw and length-normalized scores."""
    scores = scoring.compute_raw_scores(article_cells(TableReader(spark, sf_dir)))
    return scoring.penalize_length(scores)


def rank_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and rank the scorable sentences, flagging those selected for the summary."""
    tables = TableReader(spark, sf_dir)
    ranked = scoring.score_documents(tables.articles, tables.model())
    return ranked.select(*_RAW_COLUMNS, "penalized", "score", "rank", "kept")


def penalize_length_positional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and rank sentences using the penalty that pairs scores and lengths by position."""
    tables = TableReader(spark, sf_dir)
    ranked = scoring.score_documents(
        tables.articles, tables.model(), penalty="positional"
    )
    return ranked.select(*_RAW_COLUMNS, "divisor", "penalized", "score", "rank")


def summary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the scorable sentences and summary sentences of each scorable article."""
    return scoring.summary_size(
        scoring.compute_raw_scores(article_cells(TableReader(spark, sf_dir)))
    )


def select_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sentences selected for each summary, with their scores and ranks."""
    selected = scoring.select_sentences(
        scoring.rank_sentences(penalize_length(spark, sf_dir))
    )
    return selected.select("doc_id", "sentence_id", "score", "rank")


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate sentence score quantiles per section."""
    tables = TableReader(spark, sf_dir)
    ranked = scoring.score_documents(tables.articles, tables.model())
    ranked_with_section = shuffle_join(
        ranked, tables.articles.select("doc_id", "section")
    )
    return estimates.approx_score_quantiles(
        ranked_with_section, "section", SCORE_QUANTILES
    )


def keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each article's top N keywords, where N is its summary's sentence count."""
    return keyword_operators.keywords(article_cells(TableReader(spark, sf_dir)))


def keyword_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an inverted index with each keyword's article count and top ten articles by TF-IDF."""
    tables = TableReader(spark, sf_dir)
    article_keywords = keyword_operators.keywords(article_cells(tables))
    return keyword_operators.keyword_index(article_keywords, tables.articles)


def trending_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten keywords per section and week by weekly increase in article count."""
    tables = TableReader(spark, sf_dir)
    article_keywords = keyword_operators.keywords(article_cells(tables))
    return keyword_operators.trending_keywords(article_keywords, tables.articles)

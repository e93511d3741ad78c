"""Per-document keyword extraction and corpus-level keyword statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.functions.dates import utc_week
from spark_digest.functions.numeric import rounded_sort_key
from spark_digest.operators.scoring import DEFAULT_REDUCTION_RATIO, kept_count
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.ordering import top_rows
from spark_digest.plans.partitioning import DOCUMENT_KEY, shuffle_join

_DAYS_PER_WEEK = 7


def collect_terms() -> Column:
    """Return an aggregate over cells that collects a document's distinct lemmas for ranking."""
    term = F.struct((-rounded_sort_key("tfidf")).alias("level"), "lemma", "tfidf")
    return F.collect_list(F.when(F.col("is_first"), term))


def top_terms_by_weight(terms: Column, count: Column) -> Column:
    """Return the top ``count`` terms by weight as ``lemma`` and ``tfidf``; ties break by lemma."""
    top_terms = F.slice(F.sort_array(terms), 1, count.cast("int"))
    return F.transform(top_terms, lambda term: term.dropFields("level"))


def explode_keywords(
    documents: DataFrame, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Explode the ``keywords`` array into rows of 1-based ``rank``, ``lemma`` and ``tfidf``."""
    exploded = documents.select(
        *key, F.posexplode_outer("keywords").alias("pos", "keyword")
    )
    return exploded.filter(F.col("pos").isNotNull()).select(
        *key, (F.col("pos") + 1).alias("rank"), "keyword.lemma", "keyword.tfidf"
    )


def keywords(
    cells: DataFrame, reduction_ratio: float = DEFAULT_REDUCTION_RATIO
) -> DataFrame:
    """Return each document's top N lemmas by TF-IDF, where N is its summary's sentence count."""
    n_kept = kept_count(F.size(F.collect_set("sentence_id")), reduction_ratio)
    doc_keywords = cells.groupBy("doc_id").agg(
        top_terms_by_weight(collect_terms(), n_kept).alias("keywords")
    )
    return explode_keywords(doc_keywords)


def keyword_index(
    keywords_df: DataFrame, articles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Build an inverted index with each keyword's article count, outlet count and top articles.

    Args:
        keywords_df: the result of :func:`keywords`.
        articles: the ``outlet`` of each ``doc_id``.
        top_n: number of articles to list in ``top_doc_ids``, ranked by the keyword's TF-IDF.
    """
    postings = truncate_lineage(
        shuffle_join(keywords_df.drop("rank"), articles.select("doc_id", "outlet"))
    )
    totals = postings.groupBy("lemma").agg(
        F.count("*").alias("n_articles"),
        F.count_distinct("outlet").alias("n_outlets"),
        F.sum("tfidf").alias("tfidf_sum"),
    )
    top_articles = (
        top_rows(
            postings, [rounded_sort_key("tfidf").desc(), "doc_id"], top_n, by=["lemma"]
        )
        .groupBy("lemma")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "doc_id"))).doc_id.alias(
                "top_doc_ids"
            )
        )
    )
    return shuffle_join(totals, top_articles, ["lemma"])


def trending_keywords(
    keywords_df: DataFrame, articles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank keywords by week-over-week increase in article count, per section and UTC week.

    Args:
        keywords_df: the result of :func:`keywords`.
        articles: the ``section`` and ``published_at`` of each ``doc_id``. Undated rows are ignored.
        top_n: number of trending keywords to return per section and week.
    """
    dated_articles = articles.filter(F.col("published_at").isNotNull()).select(
        "doc_id", "section", utc_week("published_at").alias("week")
    )
    prev_week_window = (
        Window.partitionBy("section", "lemma")
        .orderBy(F.unix_date("week"))
        .rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    )
    increase = F.col("n_articles") - F.col("n_before")
    trending = (
        shuffle_join(keywords_df, dated_articles)
        .groupBy("section", "week", "lemma")
        .agg(F.count("*").alias("n_articles"))
        .withColumn(
            "n_before", F.zeroifnull(F.sum("n_articles").over(prev_week_window))
        )
        .filter(increase > 0)
    )
    order_by = [increase.desc(), F.desc("n_articles"), "lemma"]
    return top_rows(trending, order_by, top_n, by=["section", "week"]).select(
        "section", "week", "rank", "lemma", "n_articles", "n_before"
    )

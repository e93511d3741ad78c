"""Table-level extractive summarization, and the jobs that store, serve and audit summaries."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.functions.dates import utc_day
from spark_digest.jobs import requests, table_summaries
from spark_digest.jobs.audit import audit_and_quarantine
from spark_digest.jobs.summary_table import SummaryTable
from spark_digest.model import UNICODE_SETTINGS, IdfModel, Lexicon, TextSettings
from spark_digest.operators import quality, shortening, summaries
from spark_digest.operators.group_digests import summarize_groups
from spark_digest.operators.summaries import SUMMARY_COLUMNS
from spark_digest.operators.training import fit_model
from spark_digest.queries.results import results_folder
from spark_digest.sources import exports
from spark_digest.sources.model_store import save_model
from spark_digest.sources.tables import DEFAULT_MODEL, TableReader


def summarize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top third of each article's sentences in document order, per the default model."""
    tables = TableReader(spark, sf_dir)
    return summaries.summarize(tables.articles, tables.model())


def summarize_positional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each article using the penalty that pairs scores and lengths by position."""
    tables = TableReader(spark, sf_dir)
    return summaries.summarize(tables.articles, tables.model(), penalty="positional")


def summarize_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the briefings' summaries, keywords and scored sentences, keeping quotations intact."""
    tables = TableReader(spark, sf_dir)
    output_dir = results_folder(spark, "summarize_table")
    lexicon = replace(tables.lexicon, settings=TextSettings(splitter="quoted"))
    model_path = save_model(
        replace(tables.model(), lexicon=lexicon), f"{output_dir}/models"
    )
    return table_summaries.summarize_table(tables.briefings, model_path, output_dir)


def bootstrap_summarizer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a dictionary and model on the corpus, then return each article's summary and keywords."""
    tables = TableReader(spark, sf_dir)
    output_dir = results_folder(spark, "bootstrap_summarizer")
    lexicon = Lexicon(tables.read("stop_words"))
    summaries_df = table_summaries.bootstrap_summarizer(
        tables.training_lines,
        tables.articles,
        f"{output_dir}/models",
        output_dir,
        lexicon,
    )
    return summaries_df.select("doc_id", *SUMMARY_COLUMNS, "keywords")


def summarize_self_trained(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize documents that have no pretrained model by fitting one on the same documents."""
    tables = TableReader(spark, sf_dir)
    return summaries.summarize(tables.documents, _fit_documents_model(tables))


def summarize_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summaries and keywords for raw web pages, using a model fitted on ``documents``."""
    tables = TableReader(spark, sf_dir)
    return summaries.digest(tables.pages, _fit_documents_model(tables)).select(
        F.col("doc_id").alias("page_id"),
        *SUMMARY_COLUMNS,
        F.col("keywords.lemma").alias("keywords"),
    )


def _fit_documents_model(tables: TableReader) -> IdfModel:
    return fit_model(tables.documents, Lexicon(tables.read("stop_words")))


def summarize_unicode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize multilingual documents with one model per language, preserving Unicode letters."""
    tables = TableReader(spark, sf_dir)
    documents_df = tables.documents.withColumn("language", F.struct("lang"))
    lexicon = Lexicon(tables.read("stop_words"), settings=UNICODE_SETTINGS)
    models = fit_model(documents_df, lexicon, scope=["language"])
    return summaries.summarize(documents_df, models).select(
        "doc_id", "language.lang", *SUMMARY_COLUMNS
    )


def summarize_to_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each article iteratively until it is at most 600 characters long."""
    tables = TableReader(spark, sf_dir)
    return shortening.summarize_to_length(tables.articles, tables.model())


def section_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a five-sentence digest of the articles for each section and UTC day."""
    tables = TableReader(spark, sf_dir)
    group_cols = ["section", "day"]
    articles_df = tables.articles.withColumn("day", utc_day("published_at")).dropna(
        subset=group_cols
    )
    return summarize_groups(articles_df, tables.model(), group_cols)


def summary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute compression and content coverage metrics for each article's summary."""
    tables = TableReader(spark, sf_dir)
    return quality.summary_coverage(tables.articles, tables.model())


def audit_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each article can be meaningfully summarized, and quarantine those that fail."""
    tables = TableReader(spark, sf_dir)
    quarantine_dir = results_folder(spark, "audit_articles")
    return audit_and_quarantine(tables.articles, tables.model(), quarantine_dir)


def serve_summary_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a summary or an error status for each request in the backlog."""
    tables = TableReader(spark, sf_dir)
    return requests.serve_summary_requests(
        tables.read("summary_requests"), tables.articles, tables.models, DEFAULT_MODEL
    )


def upsert_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the articles' summaries, merge the change feed in two batches, and return the table."""
    tables = TableReader(spark, sf_dir)
    model = tables.model()
    summary_table = SummaryTable(spark, results_folder(spark, "upsert_summaries"))
    summary_table.initialize(tables.articles, model)
    summary_table.merge_backlog(tables.read("article_changes"), model, n_batches=2)
    return summary_table.read()


def resummarize_with_new_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the articles' summaries, roll out the model ``next``, and report what changed."""
    tables = TableReader(spark, sf_dir)
    summary_table = SummaryTable(
        spark, results_folder(spark, "resummarize_with_new_model")
    )
    summary_table.initialize(tables.articles, tables.model())
    return summary_table.roll_out(tables.articles, tables.model("next"))


def write_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the summary sentences in every format, then read back and union the exports."""
    tables = TableReader(spark, sf_dir)
    digests_df = summaries.digest(tables.articles, tables.model())
    output_dir = results_folder(spark, "write_results")
    selected_df = summaries.explode_scored_sentences(digests_df).filter("kept")
    exports.write_results(
        selected_df.select("doc_id", "sentence_id", "sentence"), output_dir
    )
    schema = "doc_id bigint, sentence_id int, sentence string"
    exported_dfs = [
        exports.read_results(spark, output_dir, fmt, schema).select(
            F.lit(fmt).alias("format"), "*"
        )
        for fmt in exports.EXPORT_FORMATS
    ]
    return reduce(DataFrame.union, exported_dfs)

"""Schemas and readers for a summarization service's Parquet tables, stored in a single folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.model import IdfModel, Lexicon
from spark_digest.plans.partitioning import ensure_parallelism
from spark_digest.sources.filesystem import escape_glob

DEFAULT_MODEL = "base"

SCHEMAS = {
    "articles": (
        "doc_id bigint, path string, outlet string, section string, published_at timestamp, "
        "text string"
    ),
    "article_changes": (
        "change_id bigint, doc_id bigint, action string, changed_at timestamp, "
        "received_at timestamp, text string"
    ),
    "briefings": "doc_id bigint, text string",
    "corpus_lines": (
        "line_id bigint, path string, line_no bigint, genre string, loaded_at timestamp, "
        "text string"
    ),
    "documents": "doc_id bigint, text string, lang string",
    "lemma_forms": "form string, lemma string",
    "model_terms": "model string, vocab_no int, lemma string, idf double",
    "pages": "page_id bigint, html string",
    "stop_words": "word string",
    "summary_requests": (
        "request_id bigint, doc_id bigint, model string, reduction_ratio double, "
        "requested_at timestamp"
    ),
    "tool_picks": "doc_id bigint, tool string, sentence_no int, picked_at timestamp",
    "tool_summaries": (
        "summary_id bigint, doc_id bigint, tool string, fetched_at timestamp, summary string"
    ),
}


def training_lines(corpus_lines: DataFrame) -> DataFrame:
    """Return non-empty lines of top-level .txt files as documents, as the folder reader would."""
    path = F.col("path")
    is_corpus_file = ~path.contains("/") & (F.lower(F.right(path, F.lit(4))) == ".txt")
    lines = corpus_lines.filter(is_corpus_file & (F.col("text") != ""))
    return lines.withColumnRenamed("line_id", "doc_id")


def rename_pick_columns(tool_picks: DataFrame) -> DataFrame:
    """Rename the columns of ``tool_picks`` to the names used in evaluation."""
    return tool_picks.withColumnRenamed("sentence_no", "sentence_id")


@dataclass(frozen=True)
class TableReader:
    """Reads ``<folder>/<name>.parquet`` with a declared schema, in the shape operators expect."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table listed in :data:`SCHEMAS` without transforming it."""
        path = escape_glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    @cached_property
    def articles(self) -> DataFrame:
        """The documents to summarize."""
        return ensure_parallelism(self.read("articles"), "doc_id")

    @cached_property
    def briefings(self) -> DataFrame:
        """Documents with frequent quoted speech and numbered lists."""
        return ensure_parallelism(self.read("briefings"), "doc_id")

    @cached_property
    def documents(self) -> DataFrame:
        """A multilingual corpus with no pretrained model."""
        return ensure_parallelism(self.read("documents"), "doc_id")

    @cached_property
    def pages(self) -> DataFrame:
        """Raw web pages, with columns renamed to ``doc_id`` and ``text``."""
        return ensure_parallelism(self.read("pages").toDF("doc_id", "text"), "doc_id")

    @cached_property
    def training_lines(self) -> DataFrame:
        """The training corpus, with one document per line."""
        return ensure_parallelism(training_lines(self.read("corpus_lines")), "doc_id")

    @cached_property
    def picks(self) -> DataFrame:
        """The sentences selected by external summarizers."""
        return rename_pick_columns(self.read("tool_picks"))

    @cached_property
    def lexicon(self) -> Lexicon:
        """The stop words and the lemma dictionary."""
        return Lexicon(self.read("stop_words"), self.read("lemma_forms"))

    @cached_property
    def models(self) -> IdfModel:
        """All saved models combined. A document's ``model`` column selects which one applies."""
        terms = self.read("model_terms").withColumnRenamed("vocab_no", "vocab_id")
        return IdfModel(terms, self.lexicon, scope=("model",))

    def model(self, name: str = DEFAULT_MODEL) -> IdfModel:
        """Return the saved model with the given name."""
        return IdfModel(
            self.models.terms.filter(F.col("model") == name).drop("model"), self.lexicon
        )

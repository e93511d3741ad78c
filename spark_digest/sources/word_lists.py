"""Readers for stop word lists and lemma dictionaries stored as plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.sources.filesystem import escape_glob


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with one stop word per line into a ``word`` column."""
    words = spark.read.text(escape_glob(path)).select(F.trim("value").alias("word"))
    return words.filter(F.col("word") != "")


def read_lemma_forms(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated file of ``form`` and ``lemma`` pairs, failing on malformed lines."""
    schema = "form string, lemma string"
    return spark.read.csv(
        escape_glob(path), schema, sep="\t", quote="", mode="FAILFAST"
    )

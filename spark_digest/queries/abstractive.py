"""Abstractive summarization queries over the articles.

This package does not include model weights. Set ``spark.digest.abstractiveModel`` to the folder of
a pretrained model exported to ONNX, and ``spark.digest.abstractiveInputTokens`` to the input length
that it was trained on.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spark_digest.abstractive import inference
from spark_digest.abstractive.generators import (
    InputLimit,
    LeadingWordsGenerator,
    OnnxTextToText,
    load_token_counter,
)
from spark_digest.sources.model_store import ModelNotFoundError
from spark_digest.sources.tables import TableReader

MODEL_SETTING = "spark.digest.abstractiveModel"
INPUT_TOKENS_SETTING = "spark.digest.abstractiveInputTokens"
DEFAULT_INPUT_TOKENS = 512


def batch_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each article's prompt and response. Always uses the stub model, not a real one."""
    articles = TableReader(spark, sf_dir).articles
    return inference.batch_inference(
        articles.select("doc_id", "text"), LeadingWordsGenerator
    )


def summarize_abstractive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each article with the configured model; raise ``ModelNotFoundError`` if unset."""
    model_dir = spark.conf.get(MODEL_SETTING, None)
    if not model_dir:
        raise ModelNotFoundError(
            f"Set {MODEL_SETTING} to the folder of a text-to-text model"
        )
    max_tokens = int(spark.conf.get(INPUT_TOKENS_SETTING, str(DEFAULT_INPUT_TOKENS)))
    return inference.summarize_abstractive(
        TableReader(spark, sf_dir).articles,
        partial(OnnxTextToText.load, model_dir),
        InputLimit(max_tokens, partial(load_token_counter, model_dir)),
    )


def compare_with_abstractive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each article's extractive and abstractive summaries, along with their similarity."""
    tables = TableReader(spark, sf_dir)
    abstractive_df = summarize_abstractive(spark, sf_dir)
    return inference.compare_with_abstractive(
        tables.articles, tables.model(), abstractive_df
    )

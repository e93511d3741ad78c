"""A sentence splitter for text with quoted speech and lists."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_digest.functions.quotations import LIST_MARKER, QUOTATION
from spark_digest.model import DEFAULT_SETTINGS, TextSettings
from spark_digest.operators.text import split_sentences


def split_quoted_sentences(
    documents: DataFrame, settings: TextSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split ``text`` into sentences using :func:`functions.quotations.quoted_sentence_array`.

    Returns:
        Rows of ``sentence_id`` and ``sentence``, with the flags ``has_quotation`` and
        ``is_list_item``.
    """
    return split_sentences(documents, replace(settings, splitter="quoted")).withColumns(
        {
            "has_quotation": F.col("sentence").rlike(QUOTATION),
            "is_list_item": F.col("sentence").rlike(f"^{LIST_MARKER} "),
        }
    )

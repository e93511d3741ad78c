"""Numeric expressions shared by training, ranking and reporting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_sort_key(value: Column | str, decimals: int = 9) -> Column:
    """Return a sort key that ties values equal after rounding to ``decimals`` decimal places.

    Floating-point sums depend on the order of their terms; this keeps that noise out of rankings.
    Scaling avoids the decimal conversion overhead of Spark's built-in rounding.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.floor(value * 10.0**decimals + 0.5)


def inverse_document_frequency(n_documents: Column, doc_freq: Column) -> Column:
    """Compute the smoothed IDF, which is 0 for a lemma found in every document."""
    return F.log((n_documents + 1) / (doc_freq + 1))


def is_valid_weight(weight: Column) -> Column:
    """Check that a weight is finite and non-negative. NaN fails: Spark orders it above infinity."""
    return weight.isNotNull() & (weight >= 0) & (weight < math.inf)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))

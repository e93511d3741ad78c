"""Compute several variants in one pass, then unpivot them into one row per variant."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_structs(
    label_col: str, variants: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Build a struct array for ``inline`` with each variant's key (``label_col``) and columns."""
    structs = [
        F.struct(
            F.lit(variant).alias(label_col),
            *(value.alias(name) for name, value in columns.items())
        )
        for variant, columns in variants.items()
    ]
    return F.array(*structs)

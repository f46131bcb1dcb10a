"""String similarity based on character trigrams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the lowercased text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit("(?s)(?=(...))."), 1)
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (intersection over union) of two arrays, or null if both are empty."""
    return F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        F.array_size(F.array_union(left, right)),
    )

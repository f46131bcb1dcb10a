"""Helpers for referencing and combining columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, escaping dots and backticks. A Column is returned unchanged."""
    return (
        F.col("`" + column.replace("`", "``") + "`")
        if isinstance(column, str)
        else column
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Return true where all ``columns`` are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that each is evaluated once per row.

    With ``withColumns``, predicate pushdown inlines a column's full expression at every reference in a filter.
    Spark does not inline the output of a generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )

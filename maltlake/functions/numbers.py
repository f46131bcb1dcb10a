"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maltlake.functions.columns import as_column

_DECIMAL_OR_INFINITY_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\s*+\z"
)


def lenient_double(text: Column | str) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid. Never returns NaN.

    A plain cast would also accept Java-specific literals such as ``'1d'``, ``'1.0f'`` and ``'NaN'``.
    """
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_OR_INFINITY_PATTERN), text.try_cast("double"))


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, so that missing values have a single representation."""
    return F.nanvl(as_column(number), F.lit(None))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Compute exact ceiling division for a non-negative dividend and a positive divisor."""
    return int_div(dividend, divisor) + (dividend % divisor > 0).cast("long")

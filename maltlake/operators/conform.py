"""Type casting and normalization of raw records for the silver layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from maltlake.errors import require_columns, require_non_empty
from maltlake.functions.columns import all_not_null
from maltlake.functions.folding import fold
from maltlake.functions.numbers import lenient_double, nan_to_null
from maltlake.model import COORDINATE_FIELDS, DIMENSIONS, IDENTITY_FIELDS, TEXT_FIELDS


def conform(records: DataFrame | None) -> DataFrame:
    """Cast records to the silver types, raising an error if the input is missing or empty."""
    require_non_empty(records, "the input to conform")
    return cast_fields(records)


def cast_fields(
    records: DataFrame,
    text_fields: Sequence[str] = TEXT_FIELDS,
    numeric_fields: Sequence[str] = COORDINATE_FIELDS,
) -> DataFrame:
    """Cast ``text_fields`` to string and ``numeric_fields`` to double, where present; invalid numbers become null.

    Other columns pass through, and no row is dropped.
    """
    casts = {}
    for field in records.schema:
        if field.name in text_fields:
            casts[field.name] = F.col(field.name).cast("string")
        elif field.name in numeric_fields and isinstance(field.dataType, NumericType):
            casts[field.name] = nan_to_null(F.col(field.name).cast("double"))
        elif field.name in numeric_fields:
            casts[field.name] = lenient_double(F.col(field.name).cast("string"))
    return records.withColumns(casts)


def normalize_columns(
    records: DataFrame, columns: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Replace ``columns`` with their normalized values."""
    return records.withColumns({column: fold(column) for column in columns})


def identifiable(records: DataFrame) -> DataFrame:
    """Keep the records with a non-null name, location and type, and normalize their location and type."""
    require_columns(records, IDENTITY_FIELDS, "the records")
    return normalize_columns(records.filter(all_not_null(IDENTITY_FIELDS)))

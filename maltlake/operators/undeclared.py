"""Build columns for keys that the endpoint returns outside the declared schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.columns import as_column
from maltlake.model import RECORD_FIELDS
from maltlake.operators.dedup import LINEAGE_COLUMNS
from maltlake.operators.pages import UNDECLARED_FIELDS_COLUMN

_ESCAPE_PREFIX = "key_"
_RESERVED_COLUMNS = frozenset(
    {*RECORD_FIELDS, *LINEAGE_COLUMNS, "run_date", "country_text", "state_text"}
)


def key_to_column_name(key: str) -> str:
    """Return the column name for ``key``. It depends only on the key, so it is consistent across batches.

    Plain lowercase names are unchanged. Spark is case-insensitive and some names are reserved, so any other key is
    prefixed with ``key_`` and escaped: ``_a`` for ``A``, ``__`` for ``_`` and ``_<code point>_`` for other symbols.
    """
    if (
        re.fullmatch("[a-z][a-z0-9_]*", key)
        and key not in _RESERVED_COLUMNS
        and not key.startswith(_ESCAPE_PREFIX)
    ):
        return key
    return _ESCAPE_PREFIX + re.sub("([A-Z_])|[^a-z0-9]", _escape, key)


def column_name_to_key(column: str) -> str:
    """Decode a column name to its original key. Inverse of ``key_to_column_name``."""
    if not column.startswith(_ESCAPE_PREFIX):
        return column
    return re.sub(r"_([a-z_])|_(\d+)_", _unescape, column.removeprefix(_ESCAPE_PREFIX))


def build_undeclared_columns(records: DataFrame) -> list[Column]:
    """Build a string column for each distinct key in ``other_fields``, with no limit on the number of columns."""
    keys = (
        records.select(F.explode(F.map_keys(UNDECLARED_FIELDS_COLUMN)))
        .distinct()
        .collect()
    )
    return [
        F.col(UNDECLARED_FIELDS_COLUMN)[key].alias(
            key_to_column_name(key), metadata={"key": key}
        )
        for (key,) in sorted(keys)
    ]


def list_extra_columns(df: DataFrame) -> list[str]:
    """List the columns of a stored table that hold undeclared keys."""
    return [column for column in df.columns if column not in _RESERVED_COLUMNS]


def non_null_field_entries(columns: Sequence[str]) -> Column:
    """Return an array of (``field``, ``value``) structs for the ``columns`` that are non-null in each row."""
    entries = F.array(
        *(
            F.struct(
                F.lit(column_name_to_key(column)), as_column(column).alias("value")
            )
            for column in columns
        )
    )
    return F.filter(
        entries.cast("array<struct<field: string, value: string>>"),
        lambda entry: entry["value"].isNotNull(),
    )


def _escape(sign: re.Match) -> str:
    return f"_{sign[1].lower()}" if sign[1] else f"_{ord(sign[0])}_"


def _unescape(sign: re.Match) -> str:
    return sign[1].upper() if sign[1] else chr(int(sign[2]))

"""Build, merge and apply mappings from original spellings to normalized values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.errors import LakeError, require_columns
from maltlake.functions.columns import all_not_null, as_column
from maltlake.functions.folding import fold
from maltlake.model import DIMENSIONS

Mappings = Mapping[str, DataFrame]
Normalizer = Callable[[str], str | None]

# Composite key of an entry when several mappings are stored in one table.
ENTRY_KEY = ("dimension", "original")

ACCEPTED, REJECTED = "accepted", "rejected"


def mapped_name(column: str) -> str:
    """Return the name of the column that holds the mapped values of ``column``."""
    return f"{column}_norm"


def build_normalized_entries(original_values: DataFrame) -> DataFrame:
    """Deduplicate the output of ``spellings`` and add each value's normalized form as ``normalized``."""
    return original_values.distinct().withColumn("normalized", fold("original"))


def build_mapping_pairs(
    df: DataFrame,
    column: str,
    normalized_col: str | None = None,
    normalizer: Normalizer | None = None,
    order_by: Column | str | None = None,
) -> DataFrame:
    """Build one (original, mapped value) pair per distinct non-null value of ``column``.

    If ``df`` contains ``normalized_col``, the mapped value is that column's first non-null value, ordered
    by ``order_by`` or by input order if omitted. Otherwise it comes from ``normalizer``, any Python
    string-to-string function, which is called for each distinct original value and never with a null.
    """
    require_columns(df, [column], "the mapping's input")
    if normalized_col in df.columns:
        sort_key = (
            F.monotonically_increasing_id() if order_by is None else as_column(order_by)
        )
        value = F.col(normalized_col).cast("string")
        candidates = df.select(
            F.col(column).cast("string"),
            value.alias("_value"),
            sort_key.alias("_position"),
        )
        non_null_pairs = candidates.where(all_not_null([column, "_value"]))
        return non_null_pairs.groupBy(column).agg(
            F.min_by("_value", "_position").alias(mapped_name(column))
        )
    if normalizer is None:
        raise LakeError(f"mapping {column!r} needs a normalised column or a normaliser")

    @F.pandas_udf("string")
    def normalize(originals: pd.Series) -> pd.Series:
        return originals.map(normalizer, na_action="ignore")

    # Mark the UDF as non-deterministic so that the filter reuses its result instead of evaluating it again.
    pairs = _select_distinct_values(df, column).withColumn(
        mapped_name(column), normalize.asNondeterministic()(column)
    )
    return pairs.where(F.col(mapped_name(column)).isNotNull())


def merge_mapping(existing: DataFrame, updates: DataFrame, column: str) -> DataFrame:
    """Upsert ``updates`` into a mapping, discarding rows from either input that have a null key or value."""
    mapped_col = mapped_name(column)
    combined = existing.withColumn("_new", F.lit(False)).unionByName(
        updates.withColumn("_new", F.lit(True))
    )
    return (
        combined.where(all_not_null([column, mapped_col]))
        .groupBy(column)
        .agg(F.max_by(mapped_col, "_new").alias(mapped_col))
    )


def union_mappings(mappings: Mappings) -> DataFrame:
    """Union the mappings into one table of ``dimension``, ``original`` and ``normalized``."""
    entry_dfs = (
        mapping.select(F.lit(column), column, mapped_name(column)).toDF(
            *ENTRY_KEY, "normalized"
        )
        for column, mapping in mappings.items()
    )
    return reduce(DataFrame.unionByName, entry_dfs)


def split_mappings(
    entries: DataFrame, columns: Sequence[str] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Split ``entries`` into one mapping per dimension. Inverse of ``union_mappings``."""
    return {
        column: entries.where(F.col("dimension") == column)
        .select("original", "normalized")
        .toDF(column, mapped_name(column))
        for column in columns
    }


def spellings(
    records: DataFrame, id_cols: Sequence[str] = (), columns: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Unpivot ``columns`` into one row of ``dimension`` and ``original`` per record and non-null value."""
    return records.unpivot(list(id_cols), list(columns), *ENTRY_KEY).where(
        F.col("original").isNotNull()
    )


def join_mappings(records: DataFrame, mappings: Mappings) -> DataFrame:
    """Left-join each mapping to add ``<column>_norm``, which is null where there is no exact match.

    There is no broadcast hint because mappings grow with the data. Spark broadcasts those whose files are
    below the broadcast threshold and uses shuffle joins for the rest, handling skewed keys adaptively.
    """
    require_columns(records, mappings, "the records")
    joined = records
    for column, mapping in mappings.items():
        require_columns(mapping, (column, mapped_name(column)), f"dim_{column}")
        joined = joined.join(
            mapping.select(column, mapped_name(column)), column, "left"
        )
    return joined.select(*map(as_column, records.columns), *map(mapped_name, mappings))


def apply_mapped_values(
    mapped_records: DataFrame, columns: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Replace raw values with those added by ``join_mappings`` and drop the ``<column>_norm`` columns."""
    return mapped_records.withColumns(
        {column: F.col(mapped_name(column)) for column in columns}
    ).drop(*map(mapped_name, columns))


def is_valid_record(columns: Sequence[str] = DIMENSIONS) -> Column:
    """Check that a record from ``join_mappings`` has a name and a mapped value for each of ``columns``."""
    return all_not_null(["name", *map(mapped_name, columns)])


def rejection_reasons(columns: Sequence[str] = DIMENSIONS) -> Column:
    """Return the validation failures of a record from ``join_mappings``, such as ``'name:null,city:unmapped'``."""
    reasons = [
        F.when(F.col(column).isNull(), f"{column}:null").when(
            F.col(mapped_name(column)).isNull(), f"{column}:unmapped"
        )
        for column in columns
    ]
    return F.concat_ws(",", F.when(F.col("name").isNull(), "name:null"), *reasons)


def route_records(records: DataFrame, mappings: Mappings) -> DataFrame:
    """Apply ``join_mappings``, then add each record's ``output`` (accepted or rejected) and rejection ``reasons``."""
    return join_mappings(records, mappings).withColumns(
        {
            "reasons": F.when(~is_valid_record(), rejection_reasons()),
            "output": F.when(is_valid_record(), ACCEPTED).otherwise(REJECTED),
        }
    )


def unmapped_count_exprs(columns: Sequence[str] = DIMENSIONS) -> list[Column]:
    """Build ``miss_<column>`` aggregates that count unmapped records in the output of ``join_mappings``."""
    return [
        F.count_if(F.col(mapped_name(column)).isNull()).alias(f"miss_{column}")
        for column in columns
    ]


def _select_distinct_values(df: DataFrame, column: str) -> DataFrame:
    return (
        df.select(F.col(column).cast("string"))
        .where(F.col(column).isNotNull())
        .distinct()
    )

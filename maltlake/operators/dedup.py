"""Removal, auditing and merging of duplicate brewery records within a batch."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from maltlake.errors import require_columns
from maltlake.functions.columns import as_column
from maltlake.functions.numbers import nan_to_null
from maltlake.model import DETAIL_FIELDS, IDENTITY_FIELDS
from maltlake.operators.conform import cast_fields, identifiable
from maltlake.operators.joins import salted_join
from maltlake.operators.ranking import first_per_group
from maltlake.storage.scratch import materialize

log = logging.getLogger(__name__)

BREWERY_KEY = ("batch", *IDENTITY_FIELDS)

# The same columns with the highest-cardinality one first, which is the order Spark sorts fastest.
_NAME_FIRST_KEY = (*IDENTITY_FIELDS, "batch")

CONTACT_FIELDS = ("id", "street", "postal_code", "phone", "website_url")

# Metadata columns that describe a row's source rather than the brewery.
LINEAGE_COLUMNS = ("batch", "part", "file_name", "position")


def completeness(rows: DataFrame, columns: Sequence[str] = DETAIL_FIELDS) -> Column:
    """Count the populated ``columns`` in each row. Empty strings count as populated; null and NaN do not."""
    float_columns = {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    values = (
        nan_to_null(column) if column in float_columns else as_column(column)
        for column in columns
    )
    terms = [value.isNotNull().cast("int") for value in values] or [F.lit(0)]
    # Sum pairwise, since Spark cannot analyse an expression tree that is hundreds of additions deep.
    while len(terms) > 1:
        terms = [reduce(operator.add, pair) for pair in batched(terms, 2)]
    return terms[0]


def keep_most_complete(
    rows: DataFrame,
    keys: Sequence[str] = _NAME_FIRST_KEY,
    ties: Sequence[Column | str] = (),
    scored: Sequence[str] | None = None,
    bonus: Column | int = 0,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the full row with the most populated ``scored`` columns.

    By default all columns except key and lineage columns are scored; ``bonus`` is added to the score. Ties are broken
    by ``ties`` and then by the scored values themselves, so task retries and reruns select the same row.
    """
    require_columns(rows, keys, "the rows to deduplicate")
    if scored is None:
        scored = [
            column for column in rows.columns if column not in (*keys, *LINEAGE_COLUMNS)
        ]
    if scored:
        with_score = rows.withColumn(
            "_completeness", completeness(rows, scored) + bonus
        )
        order = [F.desc("_completeness"), *ties, *map(as_column, scored)]
        return first_per_group(with_score, keys, order).drop("_completeness")
    log.warning(
        "No column is left to measure completeness; keeping one row per %s",
        ", ".join(keys),
    )
    non_key_columns = [column for column in rows.columns if column not in keys]
    return (
        first_per_group(rows, keys, [*ties, *non_key_columns])
        if non_key_columns
        else rows.distinct()
    )


def score_completeness(records: DataFrame) -> DataFrame:
    """Return the brewery key, ``record_id`` and ``completeness`` score of each identifiable raw record."""
    typed = cast_fields(identifiable(records))
    return typed.select(
        *BREWERY_KEY, "record_id", completeness(typed).alias("completeness")
    )


def select_survivors(scored: DataFrame, count_expr: Column | None = None) -> DataFrame:
    """Return each brewery's most complete record (the earliest on ties) and its record count as ``copies``.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    best = F.min(
        F.struct((-F.col("completeness")).alias("negated"), "record_id")
    ).alias("best")
    grouped = scored.groupBy(*_NAME_FIRST_KEY).agg(
        best, (F.count("*") if count_expr is None else count_expr).alias("copies")
    )
    return grouped.select(
        *BREWERY_KEY,
        "best.record_id",
        (-F.col("best.negated")).alias("completeness"),
        "copies",
    )


def get_removed_duplicates(records: DataFrame) -> DataFrame:
    """Return each raw record that deduplication removes, paired with the surviving record."""
    scored = materialize(score_completeness(records))
    survivors = materialize(select_survivors(scored).filter(F.col("copies") > 1))
    survivors = survivors.withColumnsRenamed(
        {"record_id": "survivor_record_id", "completeness": "survivor_completeness"}
    )
    joined = salted_join(
        scored, survivors, survivors.select(*_NAME_FIRST_KEY, "copies")
    )
    removed = joined.filter(F.col("record_id") != F.col("survivor_record_id"))
    return removed.select(
        "record_id",
        "batch",
        "completeness",
        "survivor_record_id",
        "survivor_completeness",
    )


def merge_fields(
    records: DataFrame, fields: Sequence[str] = CONTACT_FIELDS
) -> DataFrame:
    """Merge duplicates into one row per brewery, taking the highest-ranked non-null value for each of ``fields``.

    Records are ranked by the number of populated ``fields``, then by ``record_id``.
    """
    rows = identifiable(records)
    ranked = rows.withColumn(
        "rank", F.struct((-completeness(rows, fields)).alias("negated"), "record_id")
    )
    merged = ranked.groupBy(*_NAME_FIRST_KEY).agg(
        F.min("rank")["record_id"].alias("record_id"),
        F.count("*").alias("copies"),
        *(
            F.min_by(field, F.when(F.col(field).isNotNull(), F.col("rank"))).alias(
                field
            )
            for field in fields
        ),
    )
    return merged.select(*BREWERY_KEY, "record_id", "copies", *fields)

"""Order statistics over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.operators.joins import null_safe_join
from maltlake.storage.scratch import checkpoint

_SKETCH_ACCURACY = 50_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per group, ranked from 1 in ``rank_col``. Null keys also form groups.

    Spark applies the limit within each task before the shuffle, so even a skewed group shuffles few rows.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly across the shuffle partitions and add the partition ID as ``_range``.

    A window partitioned by group and range then stays small regardless of the group's size.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group without shuffling the whole group to one task.

    Rows are numbered within each range partition, then offset by the group's row count in preceding ranges.
    """
    partitioned = partition_by_range(df, [*keys, *order_by])
    range_keys = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, F.sum("count").over(preceding_window).alias("_carried"))
    )
    locally_numbered = partitioned.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by)) - 1,
    )
    numbered = _join_range_carryover(locally_numbered, offsets, range_keys).withColumn(
        output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0))
    )
    return numbered.drop("_range", "_carried")


def with_adjacent_value(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add the non-null ``value_col`` of the group's previous (or following) row to ``partition_by_range`` output.

    Works like ``lag`` (or ``lead``), but rows at a range boundary get their value from a summary of the adjacent range.
    """
    direction, boundary_agg = (F.desc, F.min_by) if following else (F.asc, F.max_by)
    range_keys = [*keys, "_range"]
    cross_range_window = Window.partitionBy(*keys).orderBy(direction("_range"))
    boundary_values = partitioned.groupBy(*range_keys).agg(
        F.lag(boundary_agg(value_col, order_by))
        .over(cross_range_window)
        .alias("_carried")
    )
    lagged = partitioned.withColumn(
        output_col,
        F.lag(value_col).over(
            Window.partitionBy(*range_keys).orderBy(direction(order_by))
        ),
    )
    return (
        _join_range_carryover(lagged, boundary_values, range_keys)
        .withColumn(output_col, F.coalesce(output_col, "_carried"))
        .drop("_carried")
    )


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    min_rows: int = 1,
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Compute exact medians of the non-null ``value_cols`` for each group with at least ``min_rows`` rows.

    Spark's ``median`` holds all distinct values of a group in one task. To limit this, a quantile sketch first
    finds tight bounds around the median. Clamping values to those bounds preserves the median
    and leaves only about ``8 / accuracy`` of the values distinct.
    """
    margin = 4 / accuracy
    bounds = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        *(
            F.percentile_approx(name, [0.5 - margin, 0.5 + margin], accuracy).alias(
                f"_{name}"
            )
            for name in value_cols
        ),
    )
    with_bounds = null_safe_join(
        df.select(*keys, *value_cols), bounds.filter(F.col("_rows") >= min_rows), keys
    )
    clamped = {
        name: F.least(F.greatest(name, F.col(f"_{name}")[0]), F.col(f"_{name}")[1])
        for name in value_cols
    }
    return with_bounds.groupBy(*keys).agg(
        *(F.median(value).alias(name) for name, value in clamped.items())
    )


def _join_range_carryover(
    df: DataFrame, summaries: DataFrame, range_keys: Sequence[str]
) -> DataFrame:
    """Join each range's ``_carried`` value. At most one group spans a range boundary, bounding the broadcast size."""
    return null_safe_join(
        df,
        F.broadcast(summaries.filter(F.col("_carried").isNotNull())),
        range_keys,
        "left",
    )

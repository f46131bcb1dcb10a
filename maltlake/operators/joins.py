"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.columns import all_of
from maltlake.session import get_parallelism

ROWS_PER_SALT = 5_000
TILE_ROWS = 2_000

# Any key outside the 10,000 most frequent holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. ``how`` is ``inner``, ``left``, ``full``, ``semi`` or ``anti``.

    Also useful when the right side is an aggregate. A plain join would reuse the aggregate's partitioning,
    which prevents Spark from splitting a hot key. A null-safe join shuffles each side separately, so adaptive
    query execution (AQE) can split skewed partitions or switch to a broadcast join based on runtime size.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    how: str = "inner",
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``left`` to ``right``, which has one row per key, salting hot keys to spread them across tasks.

    ``key_counts`` has the join key columns followed by each key's row count. This does not rely on AQE, which
    detects skew by compressed size and so underestimates keys whose rows are near duplicates.
    """
    *keys, count_column = key_counts.columns
    num_salts = F.least(
        F.ceil(F.col(count_column) / slice_rows),
        F.lit(8 * get_parallelism(left.sparkSession)),
    )
    hot_keys = (
        key_counts.filter(F.col(count_column) > slice_rows)
        .orderBy(F.desc(count_column), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    salted, replicated = _salt_and_replicate(
        left,
        right,
        F.broadcast(hot_keys.select(*keys, num_salts.alias("_slices"))),
        keys,
    )
    return null_safe_join(salted, replicated, [*keys, "_slice"], how).drop("_slice")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    bucket: str,
    condition: Column,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join rows that share a ``bucket`` and satisfy ``condition``, splitting oversized buckets into tiles.

    The work per bucket is quadratic in its row count, which Spark's size-based skew handling does not detect.
    A bucket with more than ``tile_rows`` rows on the right is salted into tiles of about that size, and its
    left rows are replicated to every tile. Each match is produced exactly once.
    """
    salt_counts = right.groupBy(bucket).agg(
        F.ceil(F.count("*") / tile_rows).alias("_slices")
    )
    salted, replicated = (
        side.repartition(get_parallelism(left.sparkSession), bucket, "_slice")
        for side in _salt_and_replicate(
            right, left, salt_counts.filter(F.col("_slices") > 1), [bucket]
        )
    )
    return (
        replicated.join(salted.hint("merge"), [bucket, "_slice"])
        .filter(condition)
        .drop("_slice")
    )


def _salt_and_replicate(
    to_salt: DataFrame,
    to_replicate: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt (``_slice``) to each row of one side, and replicate the other side's rows for every salt.

    ``hot_keys`` gives the number of salts (``_slices``) for the keys that have more than one.
    """
    num_salts = F.coalesce(F.col("_slices").cast("int"), F.lit(1))
    salt = F.pmod(F.hash(*to_salt.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = null_safe_join(to_salt, hot_keys, keys, "left").withColumn("_slice", salt)
    replicated = null_safe_join(to_replicate, hot_keys, keys, "left").withColumn(
        "_slice", all_salts
    )
    return salted.drop("_slices"), replicated.drop("_slices")

"""Shared vector search utilities for building bounded-size index shards and querying across them."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from maltlake.functions.columns import as_column
from maltlake.llm.arrays import unpack_lists
from maltlake.operators.ranking import top_n_per_group
from maltlake.session import get_parallelism
from maltlake.storage.scratch import materialize

SHARD_ROWS = 8_192
QUERY_ROWS = 8_192


class Ranking(NamedTuple):
    """The SQL type of a search score, and whether higher scores rank first."""

    score_type: str
    descending: bool


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is non-null and all its components are finite numbers."""
    all_finite = F.forall(
        as_column(vector), lambda value: F.abs(value.cast("double")) < math.inf
    )
    return F.coalesce(all_finite, F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    values, offsets = unpack_lists(vectors)
    return values.reshape(len(vectors), offsets[1])


def build_shards(
    vectors: DataFrame,
    build_fn: Callable[[pa.Table], pa.Table],
    schema: str,
    shard_rows: int,
    folder: str | None,
) -> DataFrame:
    """Hash-partition ``vectors`` (``id``, ``vector``) by id and materialize the output of ``build_fn`` for each shard.

    Shards hold about ``shard_rows`` rows regardless of vector similarity. Each dimensionality gets separate shards.
    """
    num_shards = _count_partitions(vectors, shard_rows)
    keys = {"dimensions": F.size("vector"), "shard": _hash_partition_id(num_shards)}

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard = build_fn(rows.sort_by("id"))
        for name, value in zip(("dimensions", "shard"), key, strict=True):
            shard = shard.append_column(name, pa.repeat(value, len(shard)))
        return shard

    sharded = (
        _deduplicate_by_id(vectors)
        .withColumns(keys)
        .repartition(get_parallelism(vectors.sparkSession), *keys)
    )
    return materialize(
        sharded.groupBy(*keys).applyInArrow(
            build_shard, f"{schema}, dimensions int, shard int"
        ),
        folder,
    )


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    search_fn: Callable[
        [pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
    ],
    ranking: Ranking,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Run every block of ``queries`` against every shard and merge the results into the top ``k`` per query.

    ``search_fn`` returns query ids, vector ids and scores. A task holds one shard and one block at a time, and limits
    its results to ``k`` per query before the merge. Ties are broken by ascending id.
    """
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = _count_partitions(queries, block_rows)
    schema = StructType.fromDDL(
        f"query_id long, vec_id long, score {ranking.score_type}"
    )
    arrow_schema = to_arrow_schema(schema)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return arrow_schema.empty_table()
        return pa.table(list(search_fn(shard, block)), schema=arrow_schema)

    replicated_index = index.withColumn(
        "query_block", _explode_partition_ids(num_blocks)
    )
    query_blocks = _deduplicate_by_id(queries).withColumns(
        {"dimensions": F.size("vector"), "query_block": _hash_partition_id(num_blocks)}
    )
    keys = ["dimensions", "shard", "query_block"]
    left, right = (
        side.repartition(get_parallelism(index.sparkSession), *keys).groupBy(*keys)
        for side in (
            replicated_index,
            query_blocks.withColumn("shard", _explode_partition_ids(num_shards)),
        )
    )
    order = [F.desc("score") if ranking.descending else F.asc("score"), "vec_id"]
    top_k = top_n_per_group(
        left.cogroup(right).applyInArrow(search_shard, schema), ["query_id"], order, k
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return (
        vectors.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _count_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_partition))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

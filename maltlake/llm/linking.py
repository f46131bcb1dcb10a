"""Cluster rows within candidate groups using a pairwise predicate, without materializing all pairs.

Each group is hash-partitioned into tiles of bounded load. A task compares the rows in a tile, skips pairs that are
already connected, and emits at most one edge per row. A sample of rows is replicated to a second tile, so a large
cluster of near-duplicates merges into one component in linear time.

Any remaining edge must involve an unresolved row, meaning one outside its group's largest component, so these rows
are replicated to every tile. No links are missed, and the extra cost is the number of unresolved rows times the
group size.

When many rows are unresolved, a caller-supplied function can prune them first. Large components are then pruned
again, against each other only. Rows that cannot match another large component are marked inactive: they stay in their
own tile, where they are still compared with the few remaining unresolved rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.llm.arrays import rebatch_by_key
from maltlake.operators.graphs import connected_components
from maltlake.operators.joins import null_safe_join
from maltlake.session import get_parallelism
from maltlake.storage.scratch import temporary_tables

# Takes a batch of rows with their features and returns a vectorized match predicate over pairs of row indices.
PairPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

TILE_LOAD = 512

_ROWS_PER_REPRESENTATIVE = 8


def cluster_within_groups(
    members: DataFrame,
    features: DataFrame,
    predicate_factory: PairPredicateFactory,
    tile_load: int = TILE_LOAD,
    thin: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find connected components by matching ``members`` (``group``, ``id``, ``load``) within each group.

    ``features`` maps each ``id`` to the columns that ``predicate_factory`` reads. ``thin`` optionally prunes members
    that provably cannot match any member of their group with a different ``root``.

    Returns ``id`` and ``root`` (the smallest id in the component) for every non-root id.
    """
    with temporary_tables(members.sparkSession) as store:
        group_stats = members.groupBy("group").agg(
            F.count("*").alias("rows"), F.sum("load").alias("total")
        )
        tile_counts = group_stats.filter(F.col("rows") > 1).select(
            "group", F.ceil(F.col("total") / tile_load).alias("tiles")
        )
        tiled_members = store(null_safe_join(members, tile_counts, ["group"]))
        primary_tile = _hash_bucket("tiles")
        replica_tile = F.when(
            _hash_bucket(F.lit(_ROWS_PER_REPRESENTATIVE), salt=1) == 0,
            _hash_bucket("tiles", salt=2),
        ).otherwise(primary_tile)
        assignments = tiled_members.withColumn(
            "tile", F.explode(F.array_distinct(F.array(primary_tile, replica_tile)))
        )
        cells = assignments.select(
            _cell_key("tile"),
            "id",
            F.col("id").alias("root"),
            F.col("id").alias("side"),
        )
        roots = connected_components(
            _compare_within_cells(cells, features, predicate_factory)
        ).toDF("id", "root")
        multi_tile_members = tiled_members.filter(F.col("tiles") > 1)
        if multi_tile_members.isEmpty():
            return roots
        members_with_roots = null_safe_join(multi_tile_members, roots, ["id"], "left")
        multi_tile_members = store(
            members_with_roots.withColumns(
                {"root": F.coalesce("root", "id"), "rests": F.lit(False)}
            )
        )
        unresolved_groups = store(
            _find_unresolved_groups(multi_tile_members, tile_load)
        )
        (max_buckets,) = unresolved_groups.agg(F.max("parties")).first()
        if not max_buckets:
            return roots
        if thin and max_buckets > 1:
            multi_tile_members = store(thin(multi_tile_members))
            large_components = store(
                _get_large_component_members(multi_tile_members, tile_load)
            )
            if not large_components.isEmpty():
                multi_tile_members = store(
                    _mark_inactive(
                        multi_tile_members,
                        large_components.join(
                            thin(large_components), ["group", "id"], "anti"
                        ),
                    )
                )
            unresolved_groups = _find_unresolved_groups(multi_tile_members, tile_load)
        new_edges = store(
            _compare_within_cells(
                _build_unresolved_cells(
                    multi_tile_members.drop("tiles"), unresolved_groups
                ),
                features,
                predicate_factory,
            )
        )
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.union(new_edges)).toDF("id", "root")
        )


def _get_large_component_members(members: DataFrame, tile_load: int) -> DataFrame:
    """Return members of components whose load exceeds ``tile_load``, in groups with at least two such components."""
    large_components = (
        members.groupBy("group", "root")
        .agg(F.sum("load").alias("total"))
        .filter(F.col("total") > tile_load)
    )
    eligible_groups = (
        large_components.groupBy("group").count().filter(F.col("count") > 1)
    )
    return null_safe_join(
        members,
        null_safe_join(large_components, eligible_groups, ["group"], "semi"),
        ["group", "root"],
        "semi",
    )


def _mark_inactive(members: DataFrame, inactive_members: DataFrame) -> DataFrame:
    inactive_flags = inactive_members.select(
        "group", "id", F.lit(True).alias("rests")
    ).distinct()
    return (
        members.drop("rests")
        .join(inactive_flags, ["group", "id"], "left")
        .fillna({"rests": False})
    )


def _find_unresolved_groups(members: DataFrame, tile_load: int) -> DataFrame:
    """Return the groups that have active rows outside their largest component.

    ``largest`` is that component's root, ``tiles`` is the group's tile count, and ``parties`` is the number of
    tile-sized buckets needed for those rows.
    """
    active_load = F.sum(F.when(F.col("rests"), 0).otherwise(F.col("load"))).alias(
        "roaming"
    )
    components = members.groupBy("group", "root").agg(
        F.sum("load").alias("load"), active_load
    )
    largest = F.max(F.struct("load", "root", "roaming"))
    group_stats = components.groupBy("group").agg(
        largest["root"].alias("largest"),
        F.ceil(F.sum("load") / tile_load).alias("tiles"),
        F.ceil((F.sum("roaming") - largest["roaming"]) / tile_load).alias("parties"),
    )
    return group_stats.filter(F.col("parties") > 0)


def _build_unresolved_cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build a cell for each pairing of a group's tiles (side 0) with its buckets of unresolved rows (side 1)."""
    joined_df = null_safe_join(members, groups, ["group"])
    tile_side = joined_df.withColumns(
        {"side": F.lit(0), "tile": _hash_bucket("tiles")}
    ).withColumn("party", _explode_buckets("parties"))
    unresolved_df = joined_df.filter(
        (F.col("root") != F.col("largest")) & ~F.col("rests")
    )
    probe_side = unresolved_df.withColumns(
        {"side": F.lit(1), "party": _hash_bucket("parties")}
    ).withColumn("tile", _explode_buckets("tiles"))
    return tile_side.unionByName(probe_side).select(
        _cell_key("tile", "party"), "id", "root", "side"
    )


def _hash_bucket(num_buckets: Column | str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("group", "id", F.lit(salt)), num_buckets)


def _explode_buckets(num_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col) - 1))


def _cell_key(*bucket_cols: str) -> Column:
    return F.xxhash64("group", *bucket_cols).alias("cell")


def _compare_within_cells(
    cells: DataFrame, features: DataFrame, predicate_factory: PairPredicateFactory
) -> DataFrame:
    """Compare rows in each cell that differ in both ``side`` and ``root``, and return edges spanning the matches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            yield _find_spanning_edges(batch, predicate_factory(batch))

    partitioned_df = null_safe_join(cells, features, ["id"]).repartition(
        get_parallelism(cells.sparkSession), "cell"
    )
    return partitioned_df.sortWithinPartitions("cell").mapInArrow(
        process_partition, "id long, root long"
    )


def _find_spanning_edges(
    batch: pa.RecordBatch, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    """Find spanning edges with union-find, comparing rows at increasing offsets, vectorized across cells."""
    cells = batch["cell"].to_numpy()
    sides = batch["side"].to_numpy()
    root_ids, nodes = np.unique(batch["root"].to_numpy(), return_inverse=True)
    cell_ends = np.searchsorted(cells, cells, side="right")
    parent = np.arange(len(root_ids))
    left = np.arange(len(cells))
    for offset in count(1):
        left = left[left + offset < cell_ends[left]]
        if not len(left):
            break
        candidates = left[
            (parent[nodes[left]] != parent[nodes[left + offset]])
            & (sides[left] != sides[left + offset])
        ]
        matched = candidates[predicate(candidates, candidates + offset)]
        parent = _union_sets(parent, nodes[matched], nodes[matched + offset])
    is_non_root = parent != np.arange(len(root_ids))
    return pa.record_batch(
        {"id": root_ids[is_non_root], "root": root_ids[parent[is_non_root]]}
    )


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair. On entry and return, each node points to the smallest node in its set."""
    while not np.array_equal(left_roots := parent[left], right_roots := parent[right]):
        np.minimum.at(
            parent,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent

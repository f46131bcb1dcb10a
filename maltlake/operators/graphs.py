"""Graph algorithms implemented as iterative joins.

Each iteration is written to a table to keep query plans short and tolerate executor loss. Checkpointing is not enough:
it preserves Spark's size estimate, which every join squares, until planning a long chain spends minutes computing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.operators.joins import null_safe_join
from maltlake.storage.scratch import materialize, temporary_tables


def resolve_pointer_chains(
    links: DataFrame, scope: Sequence[str], node: str, target: str
) -> DataFrame:
    """Resolve each ``node`` to its terminal value by following its single pointer within ``scope``.

    A path ends at a value that is not a node or that points to itself. The result has that value as
    ``target`` and the path length as ``hops``; both are null if the path enters a cycle.

    Pointer jumping doubles the distance covered per iteration, so a chain of n links takes about log2(n)
    iterations. Once an iteration resolves no new paths, the remaining ones can never be resolved.
    """
    is_self_loop = F.col(node) == F.col(target)
    initial_state = {"hops": (~is_self_loop).cast("long"), "done": is_self_loop}
    with temporary_tables(links.sparkSession) as store:
        paths = store(links.select(*scope, node, target).withColumns(initial_state))
        prev_unresolved, num_unresolved = None, paths.filter(~F.col("done")).count()
        while num_unresolved not in (0, prev_unresolved):
            successors = paths.select(
                *scope,
                F.col(node).alias(target),
                F.struct(target, "hops", "done").alias("next"),
            )
            extended = null_safe_join(
                paths.filter(~F.col("done")), successors, [*scope, target], "left"
            ).select(
                *scope,
                node,
                F.coalesce(F.col("next")[target], target).alias(target),
                (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
                F.coalesce("next.done", F.lit(True)).alias("done"),
            )
            paths = store(paths.filter("done").unionByName(extended))
            prev_unresolved, num_unresolved = (
                num_unresolved,
                paths.filter(~F.col("done")).count(),
            )
        resolved_columns = (
            F.when(F.col("done"), F.col(name)).alias(name) for name in (target, "hops")
        )
        return materialize(paths.select(*scope, node, *resolved_columns))


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list of numeric node ids.

    The result has ``node`` and ``root``, the smallest node in its component, for every non-root node.
    The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014): the edge count never grows, long chains halve in each iteration, and a
    node's neighbours are only aggregated with ``min``, never collected.
    """
    src, dst = edges.columns
    ordered = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    with temporary_tables(edges.sparkSession) as store:
        edges = store(ordered.filter(F.col("high") != F.col("low")).distinct())
        while not _is_star_forest(edges):
            edges = store(_small_star(store(_large_star(edges))))
        return materialize(
            edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = null_safe_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = null_safe_join(edges, _get_min_neighbours(edges), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()

"""Approximate nearest neighbour search with one hierarchical navigable small-world (HNSW) graph per shard.

The graphs follow Malkov and Yashunin (2016). The index is a table with one row per node, where ``neighbours`` is a
flat array: ``2 * links`` slots for the base layer, then ``links`` for each upper layer, padded with -1.
Nodes are numbered from the highest layer down, so node 0 is the entry point and every layer is a prefix of the nodes.

In both the index and the queries, rows are dropped if their id is null or their vector is null, zero, empty or
contains a null or non-finite component. Rows are deduplicated by id, keeping the smallest vector. Vectors are compared
only with those of the same dimension. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.llm.arrays import lengths_to_offsets, pack_lists, unpack_lists
from maltlake.llm.vectors import (
    QUERY_ROWS,
    SHARD_ROWS,
    Ranking,
    build_shards,
    is_finite,
    search_shards,
    to_matrix,
)

_NODE_SCHEMA = (
    "node int, ids array<long>, vector array<double>, neighbours array<int>, links int"
)

# Number of nodes inserted, or queries searched, per vectorized batch.
_VECTOR_BATCH_SIZE = 256


def build_index(
    vectors_df: DataFrame,
    links: int = 16,
    ef_construction: int = 100,
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Build an HNSW index table from ``vectors_df`` (``vec_id``, ``embedding``), saved to ``folder`` if given.

    Identical vectors in a shard share one node, so that a search cannot get stuck in a cluster of duplicates.
    """
    if links < 2 or ef_construction < 1:
        raise ValueError("links must be at least 2 and ef_construction at least 1")

    def build_graph(shard: pa.Table) -> pa.Table:
        rng = np.random.default_rng(seed)
        unique_vectors, inverse = np.unique(
            to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        order = rng.permutation(len(unique_vectors))
        points = unique_vectors[order]
        row_to_node = np.argsort(order)[inverse.ravel()]
        levels = np.sort(rng.geometric(1 - 1 / links, len(points)) - 1)[::-1]
        member_ids = shard["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        nodes = {
            "node": np.arange(len(points), dtype=np.int32),
            "ids": pack_lists(member_ids, lengths_to_offsets(np.bincount(row_to_node))),
            "vector": pack_lists(points),
            "neighbours": pack_lists(
                *_build_layers(
                    points - points.mean(axis=0), levels, links, ef_construction
                )
            ),
            "links": np.full(len(points), links, np.int32),
        }
        return pa.table(nodes)

    return build_shards(
        _select_valid_vectors(vectors_df), build_graph, _NODE_SCHEMA, shard_rows, folder
    )


def search_nearest_neighbours(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    ef_search: int = 128,
    block_rows: int = QUERY_ROWS,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each query (``vec_id``, ``embedding``), excluding self-matches.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance. Ties are broken by
    the smaller id. A query returns fewer rows if there are fewer candidates, and none if the index is empty. A larger
    ``ef_search`` improves recall at the cost of search time.
    """

    def search_shard(shard: pa.Table, query_block: pa.Table) -> tuple[np.ndarray, ...]:
        graph = _HnswGraph(shard)
        ids = query_block["id"].to_numpy()
        queries = to_matrix(query_block["vector"])
        batches = (
            slice(start, start + _VECTOR_BATCH_SIZE)
            for start in range(0, len(ids), _VECTOR_BATCH_SIZE)
        )
        results = [
            graph.nearest(ids[batch], queries[batch], k, max(ef_search, k + 1))
            for batch in batches
        ]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    return search_shards(
        index_df,
        _select_valid_vectors(queries_df),
        search_shard,
        Ranking("double", descending=False),
        k,
        block_rows,
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        is_finite("embedding") & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).toDF("id", "vector")


class _HnswGraph:
    """In-memory HNSW graph for one index shard."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by("node")
        self.points = to_matrix(nodes["vector"])
        self.links = nodes["links"][0].as_py()
        self.neighbours, self.offsets = unpack_lists(nodes["neighbours"])
        self.members, self.member_offsets = unpack_lists(nodes["ids"])

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, k: int, ef: int
    ) -> tuple[np.ndarray, ...]:
        """Descend greedily to the base layer and run a beam search. Return query ids, vector ids and distances."""
        beam = np.zeros((len(queries), 1), np.int32)
        for layer in range(self.offsets[1] // self.links - 2, -1, -1):
            beam, sq_dists = self._search_layer(
                queries, beam[:, 0], layer, 1 if layer else ef
            )
        query_idx, beam_idx = np.nonzero(
            (beam >= 0) & (sq_dists <= sq_dists[:, k : k + 1])
        )
        nodes = beam[query_idx, beam_idx]
        rows = self.member_offsets[nodes, None] + np.arange(k + 1)
        hit_idx, member_idx = np.nonzero(rows < self.member_offsets[nodes + 1, None])
        query_ids = ids[query_idx[hit_idx]]
        vec_ids = self.members[rows[hit_idx, member_idx]]
        not_self = query_ids != vec_ids
        return (
            query_ids[not_self],
            vec_ids[not_self],
            np.sqrt(sq_dists[query_idx, beam_idx])[hit_idx][not_self],
        )

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, ef: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each beam's nearest open node until none remain. Return the beams and their squared distances."""
        beam = np.full((len(queries), ef), -1, np.int32)
        sq_dists = np.full((len(queries), ef), np.inf)
        beam[:, 0], sq_dists[:, 0] = entry_points, _squared_norms(
            self.points[entry_points] - queries
        )
        is_open = beam >= 0
        # The extra last column is a sentinel, indexed by the -1 padding in unused neighbour slots.
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, -1] = visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            beam_idx = is_open[active].argmax(axis=1)
            is_open[active, beam_idx] = False
            adjacent = self.neighbours[
                self.offsets[beam[active, beam_idx], None]
                + _get_layer_slots(layer, self.links)
            ]
            is_new = ~visited[active[:, None], adjacent]
            visited[active[:, None], adjacent] = True
            new_sq_dists = np.full(adjacent.shape, np.inf)
            new_sq_dists[is_new] = _squared_norms(
                self.points[adjacent[is_new]] - queries[active[np.nonzero(is_new)[0]]]
            )
            best = np.argsort(
                np.hstack([sq_dists[active], new_sq_dists]), axis=1, kind="stable"
            )[:, :ef]
            for current, new in (
                (beam, adjacent),
                (sq_dists, new_sq_dists),
                (is_open, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), best, axis=1
                )
        return beam, sq_dists


def _get_layer_slots(layer: int, links: int) -> np.ndarray:
    """Return the indices of a layer's slots in a node's flat neighbour array."""
    return np.arange((layer + 1) * links if layer else 0, (layer + 2) * links)


def _build_layers(
    points: np.ndarray, levels: np.ndarray, links: int, ef: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build all layers and return the nodes' concatenated neighbour arrays and their offsets."""
    offsets = lengths_to_offsets((levels + 2) * links)
    neighbours = np.full(offsets[-1], -1, np.int32)
    for layer in range(levels[0] + 1):
        layer_points = points[levels >= layer]
        slots = _get_layer_slots(layer, links)
        adjacency = _add_reverse_links(
            layer_points, _insert_nodes(layer_points, links, ef), len(slots)
        )
        neighbours[offsets[: len(layer_points), None] + slots] = adjacency
    return neighbours, offsets


def _insert_nodes(points: np.ndarray, links: int, ef: int) -> np.ndarray:
    """Link each node to a diverse subset of the ``ef`` nearest nodes inserted before it.

    Shard size is bounded, so a matrix product finds those candidates exactly and faster than a graph traversal.
    """
    sq_norms, selected = _squared_norms(points), []
    for start in range(0, len(points), _VECTOR_BATCH_SIZE):
        nodes = np.arange(start, min(start + _VECTOR_BATCH_SIZE, len(points)))
        stop = nodes[-1] + 1
        partial_sq_dists = sq_norms[:stop] - 2 * points[nodes] @ points[:stop].T
        partial_sq_dists[:, start:][nodes >= nodes[:, None]] = np.inf
        nearest = np.argpartition(partial_sq_dists, min(ef, stop) - 1, axis=1)[:, :ef]
        selected.append(
            _select_diverse(
                points, nodes, np.where(nearest < nodes[:, None], nearest, -1), links
            )
        )
    return np.vstack(selected)


def _add_reverse_links(
    points: np.ndarray, neighbours: np.ndarray, max_degree: int
) -> np.ndarray:
    """Make every link bidirectional, then prune the links of nodes that exceed ``max_degree``."""
    later_nodes = np.nonzero(neighbours >= 0)[0]
    earlier_nodes = neighbours[neighbours >= 0]
    sources = np.concatenate([later_nodes, earlier_nodes])
    targets = np.concatenate([earlier_nodes, later_nodes])
    degrees = np.bincount(sources, minlength=len(points))
    offsets = lengths_to_offsets(degrees)
    targets = np.append(targets[np.argsort(sources, kind="stable")], -1)
    adjacency = np.empty((len(points), max_degree), np.int32)
    for nodes in np.array_split(
        np.argsort(degrees), -(-len(points) // _VECTOR_BATCH_SIZE)
    ):
        slots = np.arange(max(max_degree, degrees[nodes].max()))
        candidates = targets[
            np.where(slots < degrees[nodes, None], offsets[nodes, None] + slots, -1)
        ]
        over_limit = degrees[nodes] > max_degree
        adjacency[nodes] = candidates[:, :max_degree]
        adjacency[nodes[over_limit]] = _select_diverse(
            points, nodes[over_limit], candidates[over_limit], max_degree
        )
    return adjacency


def _select_diverse(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, limit: int
) -> np.ndarray:
    """Select candidates nearest first, deferring those closer to an already selected neighbour than to the node."""
    rows = np.arange(len(nodes))
    deltas = points[candidates] - points[nodes, None]
    sq_dists = np.where(candidates >= 0, _squared_norms(deltas), np.inf)
    selected = np.full((len(nodes), limit), -1, np.int32)
    deferred = candidates < 0
    for slot in range(limit):
        preferred = np.where(deferred, np.inf, sq_dists).argmin(axis=1)
        best = np.where(deferred.all(axis=1), sq_dists.argmin(axis=1), preferred)
        selected[:, slot] = np.where(
            np.isfinite(sq_dists[rows, best]), candidates[rows, best], -1
        )
        deferred |= (
            2 * (deltas @ deltas[rows, best, :, None])[:, :, 0]
            > sq_dists[rows, best, None]
        )
        deferred[rows, best], sq_dists[rows, best] = True, np.inf
    return selected


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)

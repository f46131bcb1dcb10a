"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Each shard's documents are reordered so that similar ones are adjacent, then split into contiguous blocks. Each
block stores per-term minimum and maximum weights and a forward index. A query computes an upper bound on each
block's score and evaluates blocks in descending bound order until none can enter the top k. A term is a vector
component. Weights may be negative, so a negative query weight uses the block's minimum instead of its maximum.

In both the index and the queries, rows with a null id, vector or vector component are dropped. Rows are deduplicated
by id, keeping the smallest vector. Vectors are compared only with those of the same dimension. Other columns are
ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.columns import as_column
from maltlake.llm.arrays import pack_lists, unpack_lists
from maltlake.llm.vectors import (
    QUERY_ROWS,
    SHARD_ROWS,
    Ranking,
    build_shards,
    is_finite,
    search_shards,
    to_matrix,
)

_BLOCK_SCHEMA = (
    "ids array<long>, forward array<long>, maxima array<long>, minima array<long>"
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer ``floor(scale * x)``. Return null unless all components are finite."""
    scaled = F.transform(
        as_column(vector), lambda value: F.floor(value.cast("double") * scale)
    )
    return F.when(is_finite(vector), scaled)


def build_index(
    vectors_df: DataFrame,
    block_size: int = 8,
    shard_rows: int = SHARD_ROWS,
    folder: str | None = None,
) -> DataFrame:
    """Index integer vectors (``vec_id``, ``embedding``) as a table of blocks, saved to ``folder`` if given."""
    if block_size < 1:
        raise ValueError("block_size must be positive")
    return build_shards(
        _select_valid_vectors(vectors_df),
        lambda shard: build_blocks(shard, block_size),
        _BLOCK_SCHEMA,
        shard_rows,
        folder,
    )


def search_top_inner_products(
    index_df: DataFrame, queries_df: DataFrame, k: int = 5, block_rows: int = QUERY_ROWS
) -> DataFrame:
    """Find the ``k`` indexed vectors with the highest inner product for each query, excluding self-matches.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller id. A query returns
    fewer rows if there are fewer candidates, and none if the index is empty. Fails if products could overflow int64.
    """

    def search_shard(
        shard: pa.Table, queries: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        index = BlockIndex(shard)
        query_ids = queries["id"].to_numpy()
        results = [
            index.top(qid, query, k)
            for qid, query in zip(query_ids, to_matrix(queries["vector"]), strict=True)
        ]
        vec_ids, scores = zip(*results, strict=True)
        return (
            np.repeat(query_ids, list(map(len, vec_ids))),
            np.concatenate(vec_ids),
            np.concatenate(scores),
        )

    return search_shards(
        index_df,
        _select_valid_vectors(queries_df),
        search_shard,
        Ranking("long", descending=True),
        k,
        block_rows,
    )


def build_blocks(shard: pa.Table, block_size: int) -> pa.Table:
    """Build the index blocks for one shard (``id``, ``vector``)."""
    weights = to_matrix(shard["vector"])
    order = _order_by_bisection(weights, np.arange(len(weights)), block_size)
    weights = weights[order]
    starts = np.arange(0, len(order), block_size)
    offsets = np.append(starts, len(order))
    blocks = {
        "ids": pack_lists(shard["id"].to_numpy()[order], offsets),
        "forward": pack_lists(weights.ravel(), offsets * weights.shape[1]),
        "maxima": pack_lists(np.maximum.reduceat(weights, starts)),
        "minima": pack_lists(np.minimum.reduceat(weights, starts)),
    }
    return pa.table(blocks)


class BlockIndex:
    """In-memory block-max index for one shard. ``blocks_scored`` counts the blocks that were not pruned."""

    def __init__(self, blocks: pa.Table) -> None:
        self.maxima = to_matrix(blocks["maxima"])
        self.minima = to_matrix(blocks["minima"])
        ids, offsets = unpack_lists(blocks["ids"])
        sizes = np.diff(offsets)
        dim = self.maxima.shape[1]
        self.filled = np.arange(sizes.max()) < sizes[:, None]
        self.ids, self.forward = np.zeros(self.filled.shape, np.int64), np.zeros(
            (*self.filled.shape, dim), np.int64
        )
        self.ids[self.filled] = ids
        self.forward[self.filled] = unpack_lists(blocks["forward"])[0].reshape(
            len(ids), dim
        )
        self.smallest_ids = np.minimum.reduceat(ids, offsets[:-1])
        self.magnitudes = np.abs(
            np.vstack([self.maxima, self.minima]).astype(float)
        ).max(axis=0)
        self.blocks_scored = 0

    def top(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents. Blocks are scored in batches that double in size."""
        if self.magnitudes @ np.abs(query.astype(float)) >= 2.0**63:
            raise OverflowError(
                "inner products could exceed 64 bits; quantize with a smaller scale"
            )
        upper_bounds = self.maxima @ np.maximum(query, 0) + self.minima @ np.minimum(
            query, 0
        )
        pending = np.lexsort((self.smallest_ids, -upper_bounds))
        batch_size = 1
        ids = scores = np.zeros(0, np.int64)
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.blocks_scored += len(batch)
            batch_ids = self.ids[batch]
            batch_scores = self.forward[batch] @ query
            is_candidate = self.filled[batch] & (batch_ids != query_id)
            if len(ids) == k:
                is_candidate &= batch_scores >= scores[-1]
            ids = np.append(ids, batch_ids[is_candidate])
            scores = np.append(scores, batch_scores[is_candidate])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                wins_tie = (upper_bounds[pending] == scores[-1]) & (
                    self.smallest_ids[pending] < ids[-1]
                )
                pending = pending[(upper_bounds[pending] > scores[-1]) | wins_tie]
        return ids, scores


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(is_finite("embedding"))
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    ).toDF("id", "vector")


def _order_by_bisection(
    weights: np.ndarray, indices: np.ndarray, block_size: int
) -> np.ndarray:
    """Order ``indices`` by recursive bisection along the axis between two distant points, to tighten block bounds."""
    if len(indices) <= block_size:
        return indices
    points = weights[indices].astype(float)
    pivot_a = points[np.square(points - points[0]).sum(axis=1).argmax()]
    pivot_b = points[np.square(points - pivot_a).sum(axis=1).argmax()]
    sorted_indices = indices[np.argsort(points @ (pivot_b - pivot_a), kind="stable")]
    halves = np.split(
        sorted_indices, [-(-len(indices) // (2 * block_size)) * block_size]
    )
    return np.concatenate(
        [_order_by_bisection(weights, half, block_size) for half in halves]
    )

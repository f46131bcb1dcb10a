"""Near-duplicate detection using b-bit MinHash.

1. Sketch each text and deduplicate identical shingle sets, keeping one representative of each.
2. Treat representatives that share an LSH band as candidates, and cluster those whose estimated similarity is high
   enough. Shared boilerplate causes bucket collisions but does not form clusters by itself.
3. Reread only the documents in candidate clusters and verify their matches against the full shingle sets.

Steps 2 and 3 use ``linking``, so no step materializes all pairs in a group or loads a large group into one task.
Runtime is linear for a large cluster of near-duplicates. It is also linear for pages that share a template but have
too much unique text to match (even if each has its own near-duplicates), and for a few large clusters around versions
of a text that are too different to match each other.

Text is split on ASCII whitespace and ASCII-lowercased. Null and blank texts have no shingles and never match; rows
with a null id never match either. Ids are integers, and rows with the same id are treated as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from maltlake.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    rebatch_rows,
    unpack_bytes,
    unpack_lists,
)
from maltlake.llm.columns import text_or_empty
from maltlake.llm.linking import TILE_LOAD, cluster_within_groups
from maltlake.llm.minhash import MinHash
from maltlake.operators.joins import null_safe_join
from maltlake.operators.ranking import first_per_group
from maltlake.storage.scratch import materialize, temporary_tables

# Maximum number of ids to broadcast when filtering documents. Larger lists use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000

# Number of shingles that add one unit to a row's tile load.
_SHINGLES_PER_LOAD_UNIT = 2_048

_SKETCH_SCHEMA = (
    "id long, n_shingles long, digest binary, bands array<long>, signature binary"
)


def cluster_near_duplicates(
    docs: DataFrame, scheme: MinHash | None = None, tile_load: int = TILE_LOAD
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate cluster.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether ``doc_id`` equals ``component_id``). Other input columns are ignored.
    """
    scheme = scheme or MinHash()
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    with temporary_tables(docs.sparkSession) as store:

        def materialize_shingle_sets(members: DataFrame) -> DataFrame:
            ids = store(members.select("id").distinct())
            return store(
                _compute_shingle_sets(
                    _filter_by_ids(texts, ids, "semi"), scheme
                ).distinct()
            )

        sketches = store(_compute_sketches(texts, scheme))
        representatives = store(
            first_per_group(
                sketches.filter(F.col("digest").isNotNull()), ["digest"], ["id"]
            )
        )

        candidate_roots = cluster_within_groups(
            representatives.select(
                F.explode("bands").alias("group"), "id", F.lit(1).alias("load")
            ),
            representatives.select("id", "signature"),
            partial(_make_minhash_predicate, scheme),
            tile_load,
            thin=lambda members: prune_unmatchable_members(
                members, materialize_shingle_sets(members), scheme.threshold, store
            ),
        )
        candidate_clusters = candidate_roots.union(
            candidate_roots.select("root", "root").distinct()
        ).toDF("id", "group")

        shingle_sets = materialize_shingle_sets(candidate_clusters)
        loads = shingle_sets.select(
            "id",
            (1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_LOAD_UNIT)).alias("load"),
        )
        roots = cluster_within_groups(
            null_safe_join(candidate_clusters, loads, ["id"]),
            shingle_sets,
            partial(_make_exact_jaccard_predicate, scheme),
            tile_load,
            thin=lambda members: prune_unmatchable_members(
                members, shingle_sets, scheme.threshold, store
            ),
        )

        digest_roots = null_safe_join(representatives, roots, ["id"], "left").select(
            "digest", F.coalesce("root", "id").alias("root")
        )
        labeled_df = null_safe_join(sketches, digest_roots, ["digest"], "left").select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("root", "id").alias("component_id"),
        )
        return materialize(
            labeled_df.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash | None = None) -> DataFrame:
    """Keep the row with the smallest id in each cluster and deduplicate repeated ids, preserving all columns."""
    components = cluster_near_duplicates(docs, scheme).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = components.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    unaffected_docs = _filter_by_ids(docs, duplicate_ids.select("doc_id"), "anti")
    repeated_docs = _filter_by_ids(
        docs, duplicate_ids.filter("kept").select("doc_id"), "semi"
    )
    packed_df = repeated_docs.select("doc_id", F.struct("*").alias("row"))
    return unaffected_docs.union(
        first_per_group(packed_df, ["doc_id"], [F.to_json("row")]).select("row.*")
    )


def prune_unmatchable_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Drop ``members`` (``group``, ``id``) that share too few shingles with other components to match them.

    The optional ``root`` column identifies existing components; without it, each member is its own component. Sets
    of sizes m and n match if and only if they share at least ``(m + n) * threshold / (1 + threshold)`` shingles. A
    set's overlap with other components therefore bounds the size of any new match, and a member is kept only if its
    group contains a set within that bound.
    """
    relaxed_threshold = threshold - 1e-9
    set_key_cols = ["id", "n_shingles", "content"]
    roots = members.select(
        "id", F.col("root" if "root" in members.columns else "id").alias("root")
    ).distinct()
    sets_with_roots = shingle_sets.join(roots, "id").withColumn(
        "content", F.xxhash64("shingles")
    )
    exploded_df = sets_with_roots.select(
        *set_key_cols, "root", F.explode("shingles").alias("shingle")
    )
    shingle_flags = exploded_df.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("among_strangers")
    )
    shared_shingles = store(shingle_flags.filter("among_strangers").select("shingle"))
    overlap_counts = (
        null_safe_join(exploded_df, shared_shingles, ["shingle"], "semi")
        .groupBy(set_key_cols)
        .agg(F.count("*").alias("shared"))
    )
    max_match_size = F.col("shared") * (
        1 + relaxed_threshold
    ) / relaxed_threshold - F.col("n_shingles")
    eligible_by_id = overlap_counts.filter(
        F.col("shared") >= relaxed_threshold * F.col("n_shingles")
    ).groupBy("id")
    candidates = members.join(
        eligible_by_id.agg(
            F.min("n_shingles").alias("size"), F.max(max_match_size).alias("limit")
        ),
        "id",
    )
    min_sizes = candidates.groupBy("group").agg(F.min("size").alias("smallest"))
    return (
        null_safe_join(candidates, min_sizes, ["group"])
        .filter(F.col("smallest") <= F.col("limit"))
        .select(members.columns)
    )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    num_ids, ids = ids.count(), ids.toDF("id")
    if not num_ids:
        return docs if how == "anti" else docs.limit(0)
    return docs.join(
        F.broadcast(ids) if num_ids <= MAX_BROADCAST_IDS else ids,
        docs["doc_id"] == ids["id"],
        how,
    )


def _compute_sketches(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Compute MinHash sketches. ``digest`` hashes the full shingle set and is null for rows with no id or no shingles."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            shingle_sets = list(scheme.shingle_sets(batch["text"]))
            band_keys, signatures = scheme.sketch(shingle_sets)
            columns = {
                "id": batch["doc_id"],
                "n_shingles": np.array([len(shingles) for shingles in shingle_sets]),
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "bands": pack_lists(band_keys.view(np.int64)),
                "signature": pack_bytes(signatures),
            }
            yield pa.record_batch(columns)

    is_matchable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    return texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA).withColumn(
        "digest", F.when(is_matchable, F.col("digest"))
    )


def _compute_shingle_sets(texts: DataFrame, scheme: MinHash) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            shingle_sets = list(scheme.shingle_sets(batch["text"]))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            columns = {
                "id": batch["doc_id"],
                "n_shingles": sizes,
                "signature": pack_bytes(scheme.sketch(shingle_sets)[1]),
                "shingles": pack_lists(
                    np.concatenate(shingle_sets).view(np.int64),
                    lengths_to_offsets(sizes),
                ),
            }
            yield pa.record_batch(columns).filter(sizes > 0)

    return texts.mapInArrow(
        shingle_partition,
        "id long, n_shingles long, signature binary, shingles array<long>",
    )


def _make_minhash_predicate(
    scheme: MinHash, rows: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    signatures = unpack_bytes(rows["signature"])[0].reshape(len(rows), -1)
    min_similarity = scheme.min_estimate()
    return (
        lambda left, right: scheme.estimate(signatures[left], signatures[right])
        >= min_similarity
    )


def _make_exact_jaccard_predicate(
    scheme: MinHash, rows: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    minhash_predicate = _make_minhash_predicate(scheme, rows)
    threshold = Fraction(str(scheme.threshold))
    shingles, offsets = unpack_lists(rows["shingles"])
    shingle_sets = np.split(shingles, offsets[1:-1])

    def is_similar(left: int, right: int) -> bool:
        combined = np.concatenate([shingle_sets[left], shingle_sets[right]])
        combined.sort()
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return (
            int(intersection_size) * threshold.denominator
            >= int(len(combined) - intersection_size) * threshold.numerator
        )

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = minhash_predicate(left, right)
        is_match[is_match] = list(
            map(is_similar, left[is_match].tolist(), right[is_match].tolist())
        )
        return is_match

    return match_pairs

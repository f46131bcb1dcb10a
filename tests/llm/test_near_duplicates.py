import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from maltlake.llm.linking import cluster_within_groups
from maltlake.llm.minhash import MinHash
from maltlake.llm.near_duplicates import (
    prune_unmatchable_members,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, table


def build_shingles(text, width):
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_component_roots(nodes, is_linked):
    roots = {node: node for node in nodes}
    for pair in combinations(nodes, 2):
        if is_linked(*pair):
            min_root, max_root = sorted(roots[node] for node in pair)
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_match_brute_force_connected_components(spark):
    rng = random.Random(2)
    base_text, chain_text, boilerplate, long_text = (
        generate_random_text(rng, n_words, 10**9) for n_words in (150, 300, 40, 60_000)
    )
    numbered_words = [f"n{i}" for i in range(102)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(120)),
        *(
            " ".join(chain_text.split()[start : start + 100])
            for start in range(0, 200, 5)
        ),
        *(f"{boilerplate} {generate_random_text(rng, 10)}" for _ in range(40)),
        *(
            " ".join(words)
            for words in (numbered_words, numbered_words[:87], numbered_words[16:])
        ),
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    rng.shuffle(texts)
    shingle_sets = [build_shingles(text, 3) for text in texts]

    def is_linked(left, right):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        return n_shared and Fraction(
            n_shared, len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ) >= Fraction(85, 100)

    roots = brute_force_component_roots(range(len(texts)), is_linked)
    docs = with_conflicting_columns(
        documents(spark, texts), "id", "n_shingles", "digest"
    )
    clusters = cluster_near_duplicates(
        docs, MinHash(shingle_words=3, threshold=0.85), tile_load=16
    )
    assert to_multiset(clusters) == {
        (node, len(shingle_sets[node]), root, node == root): 1
        for node, root in roots.items()
    }


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(3)
    text = generate_random_text(rng, 200)
    other_text = generate_random_text(rng, 200)
    expected_rows = [
        (1, text, "a"),
        (5, other_text, None),
        (6, None, "a"),
        (7, None, "a"),
        (None, text, "a"),
        (None, text, "a"),
    ]
    duplicate_rows = [
        (1, text, "a"),
        (2, text.upper(), "b"),
        (3, apply_random_edits(rng, text, 2), "c"),
        (5, other_text, None),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, expected_rows + duplicate_rows),
        "id",
        "row",
        "kept",
        "_rank",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", "text", "source") == to_multiset(
        table(spark, DOCUMENT_SCHEMA, expected_rows)
    )


def test_fully_connected_group_needs_linear_number_of_comparisons(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_always_true_matcher(rows):
        def are_linked(left, right):
            comparisons.add(len(left))
            return np.ones(len(left), bool)

        return are_linked

    members = spark.range(5000).withColumns({"group": F.lit(1), "load": F.lit(1)})
    assert to_multiset(
        cluster_within_groups(
            members, spark.range(5000), make_always_true_matcher, tile_load=100
        ),
        "root",
    ) == {(0,): 4999}
    assert comparisons.value < 2 * 5000


def cluster_single_group(spark, shingle_sets):
    """Cluster the sets at a Jaccard threshold of 0.85 and return each set's root and the number of pairs compared."""
    comparisons = spark.sparkContext.accumulator(0)

    def make_jaccard_matcher(rows):
        row_shingles = list(map(set, rows["shingles"].to_pylist()))

        def are_linked(left, right):
            comparisons.add(len(left))
            pairs = (
                (row_shingles[i], row_shingles[j])
                for i, j in zip(left, right, strict=True)
            )
            return np.array(
                [100 * len(a & b) >= 85 * len(a | b) for a, b in pairs], bool
            )

        return are_linked

    input_df = table(spark, "id long, shingles array<long>", enumerate(shingle_sets))
    shingles_df = input_df.withColumn("n_shingles", F.size("shingles"))
    members = shingles_df.select("id", F.lit(1).alias("group"), F.lit(1).alias("load"))
    roots = dict(
        cluster_within_groups(
            members,
            shingles_df,
            make_jaccard_matcher,
            thin=lambda candidates: prune_unmatchable_members(
                candidates, shingles_df, 0.85
            ),
        ).collect()
    )
    return [
        roots.get(node, node) for node in range(len(shingle_sets))
    ], comparisons.value


def test_prunes_templated_documents_already_clustered_with_their_duplicates(spark):
    unique_shingles = [range(1000 * page, 1000 * page + 40) for page in range(1, 201)]
    rows = [
        (2 * page + copy, [*range(60), *shingles])
        for page, shingles in enumerate(unique_shingles)
        for copy in range(2)
    ]
    shingles_df = table(spark, "id long, shingles array<long>", rows).withColumn(
        "n_shingles", F.size("shingles")
    )
    root = F.when(F.col("id") < 2, F.col("id")).otherwise(F.col("id") - F.col("id") % 2)
    members = shingles_df.select("id", F.lit(1).alias("group"), root.alias("root"))
    assert to_multiset(prune_unmatchable_members(members, shingles_df, 0.85), "id") == {
        (0,): 1,
        (1,): 1,
    }


def test_finds_single_bridge_between_large_clusters_without_comparing_all_pairs(spark):
    clustered_sets = [
        [*range(start, start + 100), 1000 * start + 500 + variant]
        for start in (0, 12)
        for variant in range(2500)
    ]
    bridge = [list(range(4, 104)), list(range(8, 108))]
    outliers = [
        [*range(start, start + 100), *range(-100 * start - 30, -100 * start)]
        for start in (0, 12)
    ]
    roots, comparisons = cluster_single_group(spark, clustered_sets + bridge + outliers)
    assert roots == [0] * 5002 + [5002, 5003]
    assert comparisons < 2500 * 2500 / 4


def test_prunes_only_templated_documents_that_cannot_reach_threshold(spark):
    template = list(range(85))
    unique_shingle_counts = {0: 15, 1: 15, 2: 0, 3: 16, 4: 7, 5: 8, 6: 15}
    rows = [
        (doc_id, template + [1000 * (doc_id + 1) + i for i in range(n_unique)])
        for doc_id, n_unique in unique_shingle_counts.items()
    ]
    shingles_df = table(spark, "id long, shingles array<long>", rows).withColumn(
        "n_shingles", F.size("shingles")
    )
    groups = {
        "only long fillings": [0, 1],
        "with the bare template": [1, 2, 3],
        "with short fillings": [4, 5, 6],
    }
    members = table(
        spark,
        "group string, id long",
        [(name, doc_id) for name, ids in groups.items() for doc_id in ids],
    )
    assert sorted(prune_unmatchable_members(members, shingles_df, 0.85).collect()) == [
        ("with short fillings", 4),
        ("with short fillings", 5),
        ("with the bare template", 1),
        ("with the bare template", 2),
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    rng = random.Random(4)
    shared_prefixes = [generate_random_text(rng, shared, 10**12) for _ in range(100)]
    text_batches = [
        pa.array(
            f"{prefix} {generate_random_text(rng, 100 - shared // 2, 10**12)}"
            for prefix in shared_prefixes
        )
        for _ in range(2)
    ]
    left, right = (
        minhash.sketch(list(minhash.shingle_sets(texts)))[1] for texts in text_batches
    )
    assert left.shape == (100, bits * 256 // 8)
    assert minhash.estimate(left, right).mean() == pytest.approx(shared / 200, abs=0.02)


def test_minhash_has_no_false_negatives_at_threshold():
    minhash = MinHash(threshold=0.85)
    rng = np.random.default_rng(5)
    shingle_sets = list(rng.integers(0, 1 << 64, (3000, 20), np.uint64))
    (bands, signatures), (subset_bands, subset_signatures) = minhash.sketch(
        shingle_sets
    ), minhash.sketch([shingles[:17] for shingles in shingle_sets])
    assert (bands == subset_bands).any(axis=1).all()
    assert (
        minhash.estimate(signatures, subset_signatures) >= minhash.min_estimate()
    ).all()
    assert minhash.min_estimate() > 0.7

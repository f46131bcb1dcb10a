import random
from collections import Counter

import pytest

from maltlake.llm.columns import word_count
from maltlake.llm.mixing import (
    cyclic_weights,
    named_weights,
    plan_mix,
    resample_documents,
    with_copy_counts,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, table

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, size long"


def compute_redistributed_targets(sizes, weights, max_epochs):
    caps, capped_targets = {
        source: max_epochs * size for source, size in sizes.items()
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_targets
        )
        targets = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        newly_capped = {
            source: caps[source] for source in targets if targets[source] > caps[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def test_sampled_source_sizes_are_within_half_a_document_of_targets(spark):
    rng = random.Random(1)
    doc_counts = {"": 2, "B": 60, "a": 600, "b": 110, "é": 4, "🍺": 300, None: 200}
    rows = [
        (doc_id, source, rng.randrange(100))
        for doc_id, source in enumerate(Counter(doc_counts).elements())
    ]
    sizes = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in doc_counts
    }
    expected = compute_redistributed_targets(
        sizes, dict(zip(doc_counts, [5, 2, 1, 5, 2, 1, 5], strict=True)), 3
    )
    assert expected["b"] == 3 * sizes["b"] > sum(sizes.values()) * 5 / 21

    docs = table(spark, DOCUMENT_SIZE_SCHEMA, rows)
    mixed = with_copy_counts(docs, plan_mix(docs, "size", cyclic_weights([5, 2, 1])))
    sampled_sizes = Counter()
    for row in mixed.collect():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(expected[row["source"]]),
        )
        assert (
            abs(row["copies"] - row["target"] / row["source_size"]) < 1
            and row["copies"] <= 3
        )
        sampled_sizes[row["source"]] += row["copies"] * row["size"]
    assert all(
        abs(sampled_sizes[source] - expected[source]) <= 50 for source in doc_counts
    )

    assert to_multiset(
        with_copy_counts(
            docs, plan_mix(docs.repartition(3), "size", cyclic_weights([5, 2, 1]))
        )
    ) == to_multiset(mixed)
    assert to_multiset(
        with_copy_counts(
            docs, plan_mix(docs, "size", cyclic_weights([5, 2, 1]), seed=1)
        )
    ) != to_multiset(mixed)


def test_max_epochs_is_enforced_even_if_budget_is_unmet(spark):
    docs = table(
        spark,
        DOCUMENT_SIZE_SCHEMA,
        [
            (1, "named", 10),
            (1, "named", 10),
            (None, "named", None),
            (2, "unnamed", 1000),
        ],
    )
    docs = with_conflicting_columns(docs, "plan", "draw", "seed", "copies", "target")
    plan = plan_mix(
        docs, "size", named_weights({"named": 1, "absent": 9}), max_epochs=2
    )
    resampled = resample_documents(docs, plan)
    assert resampled.columns == docs.columns
    assert to_multiset(resampled, "doc_id", "copies") == {
        (1, "clash"): 4,
        (None, "clash"): 2,
    }
    assert to_multiset(with_copy_counts(docs, plan), "doc_id", "copies", "target") == {
        (1, 2, 40): 2,
        (None, 2, 40): 1,
        (2, 0, 0): 1,
    }


def test_single_source_samples_edge_case_and_long_texts_exactly_once(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    docs = documents(spark, texts, source=None)
    plan = plan_mix(docs, word_count("text"), cyclic_weights([7]))
    assert to_multiset(plan, "source", "source_size") == {
        (None, sum(len(words_of(text)) for text in texts)): 1
    }
    assert to_multiset(resample_documents(docs, plan)) == to_multiset(docs)


def test_resampling_drops_zero_size_and_unplanned_sources(spark):
    plan = plan_mix(
        documents(spark, [None, " "]), word_count("text"), cyclic_weights([1])
    )
    assert (
        resample_documents(
            table(spark, DOCUMENT_SCHEMA, [(0, None, "web"), (1, "text", "other")]),
            plan,
        ).collect()
        == []
    )

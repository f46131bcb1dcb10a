import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from maltlake.llm.ordinal import CooMatrix, fit_ordinal
from maltlake.llm.queries import SEVERITY_CUE_THRESHOLDS
from maltlake.llm.toxicity import drop_toxic, train_severity_model, with_severity
from maltlake.sources.tables import read_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, table

LABEL_SCHEMA = "doc_id long, grade int"

# Synthetic insults for severity grades 1 to 3, indexed by grade.
INSULTS = ["", "grumble", "snarkwit", "vilefang"]


def test_ordinal_regression_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = rng.binomial(1, 0.3, (30_000, 4))
    weights = np.array([2, -1, 0, 3])
    thresholds = np.array([0.5, 2, 4])
    labels = np.array([0, 1, 2, 5])[
        np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    ]
    features = CooMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    model = fit_ordinal(features, labels, ridge=0.01)
    assert model.grades.tolist() == [0, 1, 2, 5]
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert (model.probabilities(features) @ model.grades).mean() == pytest.approx(
        labels.mean(), abs=0.01
    )


def test_severity_increases_with_grade_and_edge_case_texts_are_non_toxic(spark):
    rng = random.Random(2)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(600)]
    training_docs = documents(
        spark,
        [f"{generate_random_text(rng, 30)} {INSULTS[grade]}" for grade in grades]
        + [None],
    )
    labels = table(
        spark,
        LABEL_SCHEMA,
        [*enumerate(grades), (0, grades[0]), (600, 0), (1, None), (None, 3), (999, 3)],
    )
    model = train_severity_model(training_docs, labels, "grade")

    text_with_toxic_suffix = generate_random_text(rng, 50_000) + " vilefang" * 200
    texts = [
        "calm",
        "Oh, GRUMBLE!",
        "you snarkwit",
        "(vilefang)",
        text_with_toxic_suffix,
        generate_random_text(rng, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).union(
        table(spark, DOCUMENT_SCHEMA, [(None, None, None)] * 2)
    )
    docs = with_conflicting_columns(docs, "toxic", "grade")
    scored = collect_by_doc_id(with_severity(docs, model))
    assert [scored[doc_id]["grade"] for doc_id in range(4)] == [0, 1, 2, 3]
    assert [scored[doc_id]["severity"] for doc_id in range(4)] == pytest.approx(
        [0, 1, 2, 3], abs=0.2
    )
    assert {doc_id for doc_id, row in scored.items() if row["toxic"]} == {1, 2, 3, 4}
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        docs.filter(~F.col("doc_id").between(1, 4) | F.col("doc_id").isNull())
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(spark, labels):
    docs = documents(spark, ["vilefang", None])
    model = train_severity_model(docs, table(spark, LABEL_SCHEMA, labels), "grade")
    assert to_multiset(with_severity(docs, model), "toxic", "severity") == {
        (False, 0): 2
    }


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, data_dir
):
    docs, labels = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 5 == 0
    model = train_severity_model(
        docs, labels.filter(~is_held_out), "toxic", escalate_at=SEVERITY_CUE_THRESHOLDS
    )
    held_out = docs.join(
        labels.filter(is_held_out).select("doc_id", F.col("toxic").alias("label")),
        "doc_id",
    )
    confusion_matrix = to_multiset(with_severity(held_out, model), "label", "toxic")
    assert model.ordinal.grades.tolist() == [0, 1, 2, 3]
    assert confusion_matrix[1, True] >= 0.9 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]

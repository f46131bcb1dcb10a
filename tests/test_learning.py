from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from maltlake.learning import brewery_type, duplicate_matcher
from maltlake.learning.models import load_model, save_model
from maltlake.plans.learning import learn_duplicate_matcher, predict_brewery_type
from tests.support import to_multiset, entry, records, table

LABELED_PAIR_SCHEMA = (
    "pair_id long, left_record_id long, right_record_id long, same_brewery boolean"
)


def test_type_model_beats_majority_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    predictions_df = predict_brewery_type(spark, data_dir / "sf0.01")
    held_out = predictions_df.filter("held_out").collect()
    [(_, majority_count)] = Counter(row["label"] for row in held_out).most_common(1)
    assert sum(
        row["label"] == row["predicted_type"] for row in held_out
    ) > majority_count + 0.15 * len(held_out)

    records_table = pq.read_table(data_dir / "sf0.01" / "brewery_records.parquet")
    is_held_out = pc.is_in(
        records_table["record_id"], pa.array(row["record_id"] for row in held_out)
    )
    masked_labels = pc.if_else(is_held_out, "hidden", records_table["brewery_type"])
    masked_table = records_table.drop("brewery_type").append_column(
        "brewery_type", masked_labels
    )
    pq.write_table(masked_table, tmp_path / "brewery_records.parquet")
    columns = ("record_id", "predicted_type")
    assert to_multiset(predict_brewery_type(spark, tmp_path), *columns) == to_multiset(
        predictions_df, *columns
    )


@pytest.mark.parametrize("types", [["micro"], ["micro", "Brew Pub"]])
def test_saved_type_model_predicts_unseen_records(spark, tmp_path, types):
    training_df = records(
        spark,
        [
            entry(f"{label} {i}", brewery_type=label)
            for label in types
            for i in range(5)
        ],
    )
    save_model(
        spark,
        brewery_type.train_type_model(training_df),
        tmp_path / "model",
        {"accuracy": 0.5},
    )
    assert (tmp_path / "model" / "metrics.json").read_text() == '{"accuracy": 0.5}'
    unseen_df = records(spark, [entry(f"New {types[-1]}", brewery_type=None), {}])
    named_row, blank_row = brewery_type.predict_types(
        load_model(spark, tmp_path / "model"), unseen_df
    ).collect()
    assert named_row["predicted_type"] == types[-1].lower().replace(" ", "_")
    assert blank_row["predicted_type"] in ("micro", "brew_pub")


def test_type_model_learns_all_classes_and_weights_examples_by_frequency(spark):
    entries = [
        entry(f"kind{class_id} {suffix}", brewery_type=f"t{class_id}")
        for class_id in range(120)
        for suffix in "abcd"
    ]
    entries += [entry("kind0 a", brewery_type="t1")] * 50
    unseen_df = records(spark, [entry(f"kind{class_id}") for class_id in range(120)])
    predictions_df = brewery_type.predict_types(
        brewery_type.train_type_model(records(spark, entries)), unseen_df
    )
    assert to_multiset(predictions_df, "name", "predicted_type") == {
        (f"kind{class_id}", f"t{class_id or 1}"): 1 for class_id in range(120)
    }


def test_predicted_type_is_null_without_training_labels(spark):
    df = records(spark, [entry("A", brewery_type="???")])
    assert to_multiset(
        brewery_type.predict_types(brewery_type.train_type_model(df), df),
        "predicted_type",
    ) == {(None,): 1}


def test_matcher_meets_accuracy_threshold_on_held_out_pairs(spark, data_dir):
    pairs = pq.read_table(data_dir / "sf0.01" / "reviewed_pairs.parquet").to_pylist()
    labels = {pair["pair_id"]: pair["same_brewery"] for pair in pairs}
    scored_pairs = learn_duplicate_matcher(spark, data_dir / "sf0.01").collect()
    assert {row["pair_id"] for row in scored_pairs} == {
        pair_id
        for pair_id, label in labels.items()
        if label is None or pair_id % 4 == 0
    }
    is_correct = [
        row["predicted_same"] == labels[row["pair_id"]]
        for row in scored_pairs
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.8 * len(is_correct)


@pytest.mark.parametrize(
    "verdicts", [[True, False], [True, True], [False, False], [None, None]]
)
def test_pair_scores_are_symmetric_probabilities(spark, tmp_path, verdicts):
    records_df = records(
        spark,
        [
            entry("Mill", phone="1"),
            entry("Mill Co", phone="1"),
            entry("Oak", phone="2"),
            {},
        ],
    )
    pairs = [
        (0, 0, 1, verdicts[0]),
        (1, 0, 2, verdicts[1]),
        (2, 1, 0, None),
        (3, 3, 3, None),
        (4, 0, 99, None),
    ]
    features_df = duplicate_matcher.add_pair_features(
        table(spark, LABELED_PAIR_SCHEMA, pairs), records_df
    )
    if model := duplicate_matcher.train_matcher(features_df):
        save_model(spark, model, tmp_path / "model")
        model = load_model(spark, tmp_path / "model")
    scores = dict(
        duplicate_matcher.score_pairs(model, features_df)
        .select("pair_id", "score")
        .collect()
    )
    assert scores.keys() == {0, 1, 2, 3}
    assert scores[0] == scores[2]
    assert all(0 <= score <= 1 for score in scores.values())

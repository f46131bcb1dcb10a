"""Plans for model training, holdout evaluation and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.functions.columns import with_columns_evaluated_once
from maltlake.learning import brewery_type, duplicate_matcher
from maltlake.learning.models import save_model
from maltlake.sources.tables import read_table
from maltlake.storage.scratch import checkpoint, new_scratch_path

# Split by ID so that weekly copies of a held-out record cannot leak into the training set.
HELD_OUT_ID_STARTS = ("0", "1", "2")
HOLD_OUT_EVERY_NTH_PAIR = 4


def predict_brewery_type(spark: SparkSession, tables: str) -> DataFrame:
    """Train a brewery type classifier on names and field presence, then apply it to held-out and unlabelled records."""
    records = with_columns_evaluated_once(
        read_table(spark, tables, "brewery_records"), label=brewery_type.type_label()
    )
    is_labelled = F.col("label").isNotNull()
    is_held_out = is_labelled & F.coalesce(
        F.left("id", F.lit(1)).isin(*HELD_OUT_ID_STARTS), F.lit(False)
    )
    records = records.withColumn("held_out", is_held_out)

    model = brewery_type.train_type_model(records.filter(~F.col("held_out")))
    predicted = brewery_type.predict_types(
        model, records.filter(F.col("held_out") | ~is_labelled)
    )
    predictions = checkpoint(
        predicted.select("record_id", "held_out", "label", "predicted_type")
    )
    accuracy = brewery_type.report_accuracy(predictions)
    if model is not None:
        save_model(
            spark,
            model,
            f"{new_scratch_path(spark)}/type_model",
            {"accuracy": accuracy},
        )
    return predictions


def learn_duplicate_matcher(spark: SparkSession, tables: str) -> DataFrame:
    """Train a duplicate classifier on labelled record pairs, then score the held-out and unlabelled pairs."""
    pairs = read_table(spark, tables, "reviewed_pairs")
    records = read_table(spark, tables, "brewery_records")
    is_labelled = F.col("same_brewery").isNotNull()
    pairs = pairs.withColumn(
        "held_out", is_labelled & (F.col("pair_id") % HOLD_OUT_EVERY_NTH_PAIR == 0)
    )
    pair_features = checkpoint(duplicate_matcher.add_pair_features(pairs, records))

    model = duplicate_matcher.train_matcher(pair_features.filter(~F.col("held_out")))
    scored = duplicate_matcher.score_pairs(
        model, pair_features.filter(F.col("held_out") | ~is_labelled)
    )
    precision, recall = duplicate_matcher.report_precision_and_recall(scored)
    if model is not None:
        save_model(
            spark,
            model,
            f"{new_scratch_path(spark)}/duplicate_matcher",
            {"precision": precision, "recall": recall},
        )
    return scored.select("pair_id", "held_out", "score", "predicted_same")

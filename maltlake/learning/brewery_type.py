"""Predict a brewery's type to recover records that the silver layer rejects for a missing type.

Names are predictive of the type ("... Tavern & Kitchen", "... Brewing Project"), and so are missing values: a
brewery in planning seldom has a street or a phone.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, Binarizer, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.folding import fold
from maltlake.model import DETAIL_FIELDS
from maltlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

# Size of the hashed feature space. Hashing avoids collecting or truncating a vocabulary as the data grows.
NUM_FEATURES = 1 << 15

# Minimum document frequency. Rarer words identify a single brewery rather than its type.
MIN_EXAMPLES_PER_FEATURE = 4


def type_label() -> Column:
    """Return the normalized brewery type, or null if it is missing."""
    return F.nullif(fold("brewery_type"), F.lit(""))


def cues() -> Column:
    """Return the feature tokens: name words plus a presence indicator per detail field. Excludes the type label."""
    words = F.array_remove(F.split(F.coalesce(fold("name"), F.lit("")), "_"), "")
    indicators = (
        F.when(F.col(field).isNull(), f"no {field}").otherwise(f"has {field}")
        for field in DETAIL_FIELDS
    )
    return F.concat(words, F.array(*indicators))


def train_type_model(
    df: DataFrame, num_features: int = NUM_FEATURES, smoothing: float = 0.01
) -> PipelineModel | None:
    """Fit a naive Bayes model on all records that have a type, or return None if there are none.

    Records with the same name, type and populated fields, such as weekly snapshots of one entry, are aggregated into
    one example weighted by row count. Keep ``smoothing`` small: it is also added to the many unused features.
    """
    presence_flags = (
        F.when(F.col(field).isNotNull(), True).alias(field) for field in DETAIL_FIELDS
    )
    counts_df = df.groupBy("name", "brewery_type", *presence_flags).count()
    train_df = checkpoint(
        counts_df.select(type_label().alias("type"), cues().alias("cues"), "count")
    ).dropna()
    if not (num_examples := train_df.count()):
        return None
    label_indexer = StringIndexer(inputCol="type", outputCol="type_no").fit(train_df)
    stages = [
        HashingTF(
            inputCol="cues", outputCol="hashed", numFeatures=num_features, binary=True
        ),
        IDF(
            inputCol="hashed",
            outputCol="common",
            minDocFreq=min(MIN_EXAMPLES_PER_FEATURE, (num_examples + 1) // 2),
        ),
        Binarizer(inputCol="common", outputCol="features"),
        NaiveBayes(labelCol="type_no", weightCol="count", smoothing=smoothing),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def predict_types(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a ``predicted_type`` column to ``df``. The column is null if ``model`` is None."""
    if model is None:
        return df.withColumn("predicted_type", F.lit(None).cast("string"))
    return model.transform(df.withColumn("cues", cues())).select(
        *df.columns, "predicted_type"
    )


def report_accuracy(predictions_df: DataFrame) -> float | None:
    """Log and return the fraction of labelled rows whose ``predicted_type`` matches ``label``."""
    is_correct = (F.col("predicted_type") == F.col("label")).cast("int")
    accuracy, num_evaluated = predictions_df.agg(
        F.avg(is_correct), F.count(is_correct)
    ).first()
    log.info("Type model: accuracy %s on %d held-out records", accuracy, num_evaluated)
    return accuracy

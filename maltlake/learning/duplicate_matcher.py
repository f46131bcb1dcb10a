"""Train a classifier on reviewed pairs to predict whether two records describe the same brewery.

No single field is a reliable match key: branches share a name, phone and website, while duplicates often have
slightly different names. The model learns match and mismatch weights for each field.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.geo import distance_m, is_valid_coordinate, is_origin
from maltlake.functions.numbers import lenient_double
from maltlake.functions.romanization import romanize
from maltlake.functions.trigrams import jaccard, trigrams
from maltlake.session import repartition_for_parallelism
from maltlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

SAME_SITE_DISTANCE_M = 100
DIFFERENT_SITE_DISTANCE_M = 500

_TEXT_MATCH_FIELDS = (
    "id",
    "name",
    "street",
    "city",
    "state",
    "country",
    "brewery_type",
    "website_url",
)

# Normalized forms of missing-value placeholders such as 'N/A', '???' or '0000000000'.
_PLACEHOLDERS = ("", "n_a", "null", "none", "unknown")


def add_pair_features(pairs_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add the numeric feature array ``evidence`` to each pair, dropping pairs with a missing record.

    The features depend only on the records' fields and are symmetric in the left and right records.
    """
    sides = ("left", "right")
    ids_df = pairs_df.select(
        F.explode(F.array(*(f"{side}_record_id" for side in sides))).alias("record_id")
    ).distinct()
    profiles_df = checkpoint(
        _normalize_records(
            repartition_for_parallelism(
                records_df.join(ids_df, "record_id", "semi"), "record_id"
            )
        )
    )
    joined_df = pairs_df
    for side in sides:
        joined_df = joined_df.join(
            profiles_df.toDF(f"{side}_record_id", side), f"{side}_record_id"
        )
    return joined_df.select(
        *pairs_df.columns,
        _build_pair_features(F.col("left"), F.col("right")).alias("evidence"),
    )


def train_matcher(features_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the pairs that have a ``same_brewery`` label, or return None if there are none.

    Regularisation limits the effect of the few mislabelled pairs on the weights.
    """
    labelled_df = features_df.filter(F.col("same_brewery").isNotNull())
    if labelled_df.isEmpty():
        return None
    train_df = labelled_df.select(
        array_to_vector("evidence").alias("features"),
        F.col("same_brewery").cast("double"),
    )
    regression = LogisticRegression(
        labelCol="same_brewery", family="binomial", regParam=0.02, maxIter=30, tol=1e-3
    )
    return Pipeline(stages=[regression]).fit(train_df)


def score_pairs(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    """Add the match probability ``score`` and the ``predicted_same`` flag, and drop ``evidence``.

    If ``model`` is None, every pair scores 0.5.
    """
    log_odds = F.lit(0.0)
    if model is not None:
        # Score with a column expression: a freshly fitted model references its session, which is not serializable.
        regression = model.stages[-1]
        weights = enumerate(regression.coefficients.toArray().tolist())
        log_odds = sum(
            (F.col("evidence")[index] * weight for index, weight in weights),
            F.lit(regression.intercept),
        )
    scored_df = features_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored_df.withColumn("predicted_same", F.col("score") >= 0.5).drop(
        "evidence"
    )


def report_precision_and_recall(
    scored_df: DataFrame,
) -> tuple[float | None, float | None]:
    """Log and return the precision and recall of ``predicted_same`` on the labelled pairs."""
    predicted = F.col("predicted_same")
    actual = F.col("same_brewery")
    true_positives = F.count_if(predicted & actual)
    labelled_df = scored_df.filter(actual.isNotNull())
    precision, recall = labelled_df.agg(
        *(
            F.try_divide(true_positives, F.count_if(flag))
            for flag in (predicted, actual)
        )
    ).first()
    log.info(
        "Duplicate matcher: precision %s and recall %s on held-out pairs",
        precision,
        recall,
    )
    return precision, recall


def _normalize_records(df: DataFrame) -> DataFrame:
    """Normalize each record into a ``profile`` struct, replacing placeholders and invalid coordinates with null."""
    text_cols = {field: romanize(field) for field in _TEXT_MATCH_FIELDS}
    text_cols["street"] = romanize(F.coalesce("street", "address_1"))
    text_cols["phone"] = F.regexp_replace("phone", r"\A[\D0]+|\D", "")
    text_cols["postal_code"] = F.regexp_replace(
        F.substring_index("postal_code", "-", 1), r"\A0+|\W", ""
    )
    coord_cols = {
        field: lenient_double(F.col(field).cast("string"))
        for field in ("latitude", "longitude")
    }
    cleaned_df = df.select(
        "record_id",
        *(value.alias(field) for field, value in (text_cols | coord_cols).items()),
    )

    latitude, longitude = map(F.col, coord_cols)
    has_valid_coords = is_valid_coordinate(latitude, longitude) & ~is_origin(
        latitude, longitude
    )
    profile = F.struct(
        *(
            F.when(~F.col(field).isin(*_PLACEHOLDERS), F.col(field)).alias(field)
            for field in text_cols
        ),
        *(F.when(has_valid_coords, F.col(field)).alias(field) for field in coord_cols),
    )
    return cleaned_df.select("record_id", profile.alias("profile"))


def _build_pair_features(left: Column, right: Column) -> Column:
    features = []
    for field in (*_TEXT_MATCH_FIELDS, "phone", "postal_code"):
        features += [left[field] == right[field], left[field] != right[field]]
    for field in ("name", "street"):
        features.append(jaccard(trigrams(left[field]), trigrams(right[field])))
    distance = distance_m(
        left["latitude"], left["longitude"], right["latitude"], right["longitude"]
    )
    features += [distance <= SAME_SITE_DISTANCE_M, distance > DIFFERENT_SITE_DISTANCE_M]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )

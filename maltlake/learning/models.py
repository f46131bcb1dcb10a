"""Save and load fitted models."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from maltlake.errors import LakeError
from maltlake.storage import files, swap


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    folder: str,
    metrics: Mapping[str, float | None] | None = None,
) -> None:
    """Save ``model`` to ``folder``, replacing any existing model, and write held-out metrics to ``metrics.json``."""
    folder = files.qualify_path(spark, folder)
    with swap.staging_folder(folder.rpartition("/")[0]) as staging:
        model.save(f"{staging}/model")
        files.write_bytes(
            f"{staging}/model/metrics.json", json.dumps(dict(metrics or {})).encode()
        )
        swap.swap_in(f"{staging}/model", folder)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the model saved at ``folder``, raising ``LakeError`` if it does not exist."""
    path = swap.resolve_current_path(files.qualify_path(spark, folder))
    if path is None:
        raise LakeError(f"there is no model at {folder}")
    return PipelineModel.load(path)

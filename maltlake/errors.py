"""The library's exception type and input validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class LakeError(Exception):
    """Non-retryable error raised when input or stored data is invalid for a job."""


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``LakeError`` if ``df`` lacks any of ``columns``, reporting ``dataset_name`` and all missing columns."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise LakeError(f"{dataset_name} lacks the columns {missing_columns}")


def require_non_empty(df: DataFrame | None, dataset_name: str) -> None:
    """Raise ``LakeError`` if ``df`` is None or empty."""
    if df is None or df.isEmpty():
        raise LakeError(f"{dataset_name} is empty")

"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from maltlake.errors import LakeError
from maltlake.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise LakeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = f"file://{tempfile.mkdtemp(prefix='maltlake-')}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return files.qualify_path(spark, folder)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint folder, for data that a returned DataFrame will read lazily."""
    return f"{get_checkpoint_folder(spark)}/maltlake/{files.generate_unique_name()}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a folder under the checkpoint folder and deletes it on exit."""
    return files.private_folder(f"{get_checkpoint_folder(spark)}/maltlake")


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet once and read them back, so downstream steps get column pruning and size statistics."""
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted on exit.

    The final result must not depend on these tables. They are read back through ``spark``, which detaches
    micro-batch data from the streaming session and its non-adaptive query plans.
    """

    def materialize_temp_table(rows: DataFrame) -> DataFrame:
        table_path = f"{folder}/{files.generate_unique_name()}"
        rows.write.parquet(table_path)
        return spark.read.schema(rows.schema).parquet(table_path)

    with temporary_folder(spark) as folder:
        yield materialize_temp_table


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage. Cheaper than ``materialize`` for narrow rows, but unsuited to loops."""
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()

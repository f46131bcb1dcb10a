"""Per-file operations on stored tables that scale to large file counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import SparkSession

from maltlake.session import (
    flat_map_rows,
    create_small_dataframe,
    repartition_for_parallelism,
)
from maltlake.storage import files

# Up to this many files, processing on the driver is faster than launching Spark tasks.
MAX_FILES_WITHOUT_TASKS = 1_000


def visit_files(
    spark: SparkSession, roots: Sequence[str], visit: Callable[[str, str], bytes | None]
) -> set[tuple[str, bytes | None]]:
    """Call ``visit(root, file)`` for every data file under ``roots`` and return the distinct (root, result) pairs.

    Task retries call ``visit`` again for the same files.
    """
    first_files = list(
        islice(
            ((root, file) for root in roots for file in files.walk(root)),
            MAX_FILES_WITHOUT_TASKS + 1,
        )
    )
    if len(first_files) <= MAX_FILES_WITHOUT_TASKS:
        return {(root, visit(root, file)) for root, file in first_files}
    roots_df = repartition_for_parallelism(
        create_small_dataframe(spark, [(root,) for root in roots], "root string"),
        "root",
    )
    files_df = flat_map_rows(
        roots_df,
        lambda root: ((root, file) for file in files.walk(root)),
        "root string, file string",
    )
    results_df = flat_map_rows(
        repartition_for_parallelism(files_df, "file"),
        lambda root, file: [(root, visit(root, file))],
        "root string, result binary",
    )
    return {
        (root, result and bytes(result))
        for root, result in results_df.distinct().collect()
    }


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to ``target``, preserving relative paths. Rerun to resume a partial move."""
    visit_files(spark, [source], partial(_move_file, target))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. On stores without atomic rename, the per-file moves are distributed across Spark tasks."""
    if not files.supports_atomic_rename(source) and files.is_folder(source):
        move_files(spark, source, target)
    if files.exists(source):
        files.move(source, target)


def _move_file(target: str, source: str, file: str) -> None:
    if files.exists(file):
        files.move(file, target + file.removeprefix(source))

"""Writers for the raw layer: one JSON file per page, in one folder per day.

Spark's writers generate their own file names, so tasks write the page files directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.errors import LakeError
from maltlake.functions.columns import as_column
from maltlake.session import for_each_row
from maltlake.storage import files, swap
from maltlake.storage.scratch import materialize

# Raw layer path templates, compatible with both Python's % formatting and Spark's format_string.
DAY_FOLDER_FORMAT = "year=%04d/month=%02d/day=%02d"
PAGE_FILE_FORMAT = "breweries_page_%03d.json"

RUN_PARTITION_PREFIX = "run_id="
PAGE_SUFFIX = ".json"
PAGE_NUMBER_PATTERN = r"_page_(\d+)\.json\z"

# Marker file for a run that did not fetch every page. Folders written by other tools have no marker.
INCOMPLETE_MARKER = "_INCOMPLETE"


def day_folder(day: date) -> str:
    """Return the partition path for ``day``, relative to the raw layer root."""
    return DAY_FOLDER_FORMAT % (day.year, day.month, day.day)


def day_folder_expr(day: Column | str) -> Column:
    """Return the column expression equivalent of ``day_folder``."""
    return F.format_string(
        DAY_FOLDER_FORMAT, F.year(day), F.month(day), F.dayofmonth(day)
    )


def page_file_expr(page: Column | str) -> Column:
    """Return a column expression that formats a page number as a file name."""
    return F.format_string(PAGE_FILE_FORMAT, as_column(page))


def write_raw_files(pages: DataFrame, root: str) -> DataFrame:
    """Write rows of ``folder``, ``file_name``, ``content`` and ``ready`` as UTF-8 files in ``<root>/<folder>``.

    Tasks write their files to a staging folder without a shuffle. Only after all files are staged does each
    folder replace its previous version, marked as ``ready`` or incomplete. A rerun therefore leaves no
    partial files or stale pages. A row with a null file name is a placeholder for its folder. An incomplete
    folder with no files is published only if it replaces an existing folder.

    Returns the written rows without the ``content`` column.
    """
    root = files.qualify_path(pages.sparkSession, root)
    encoded_df = pages.withColumn("content", F.col("content").cast("binary"))
    with swap.staging_folder(root) as staging:
        # Materialize the file list so that executor loss cannot trigger a recomputation that rewrites the pages.
        files_df = materialize(
            encoded_df.mapInArrow(
                partial(_write_files, staging), pages.drop("content").schema
            )
        )
        folders_df = files_df.groupBy("folder").agg(
            F.bool_and("ready").alias("ready"), F.count("file_name").alias("pages")
        )
        for_each_row(folders_df, partial(_publish_folder, staging, root))
    return files_df


def restore_raw_layer(archive_df: DataFrame, root: str) -> None:
    """Restore the raw layer from an archive table with one ``(run_date, file_name, content)`` row per file."""
    folder = day_folder_expr("run_date").alias("folder")
    ready = F.lit(True).alias("ready")
    write_raw_files(archive_df.select(folder, "file_name", "content", ready), root)


def _staging_path(staging: str, folder: str) -> str:
    return f"{staging}/{folder.replace('/', ',')}"


def _write_files(
    staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Write to a temporary path, then rename, so that two attempts of a task cannot corrupt each other's output.
    temp_path = f"{staging}/{files.generate_unique_name()}/page"
    for batch in batches:
        for folder, name, content in zip(
            *batch.select(["folder", "file_name", "content"]).to_pydict().values()
        ):
            if name is None:
                files.make_folder(_staging_path(staging, folder))
            elif name in ("", ".", "..") or "/" in name:
                raise LakeError(f"{name!r} is not a file name")
            else:
                files.write_bytes(temp_path, content)
                files.move(temp_path, f"{_staging_path(staging, folder)}/{name}")
        yield batch.drop_columns("content")


def _publish_folder(
    staging: str, root: str, folder: str, ready: bool, pages: int
) -> None:
    if not (ready or pages or swap.resolve_current_path(f"{root}/{folder}")):
        return
    staged_path = _staging_path(staging, folder)
    if files.exists(staged_path):
        files.write_bytes(
            f"{staged_path}/{swap.READY_MARKER if ready else INCOMPLETE_MARKER}", b""
        )
    swap.swap_in(staged_path, f"{root}/{folder}")

"""Schema drift handling: preserve fields that the endpoint returns beyond the declared schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.model import RECORD_FIELDS
from maltlake.operators.pages import decode_pages, filter_record_rows, page_files
from maltlake.operators.undeclared import (
    non_null_field_entries,
    list_extra_columns,
    build_undeclared_columns,
)
from maltlake.storage import files, swap, trees
from maltlake.storage.scratch import materialize

SOURCE_COLUMNS = ("run_date", "file_name", "position")


def write_with_extra_columns(raw_files: DataFrame, table_path: str) -> DataFrame:
    """Write all records from readable pages to a wide table with one column per observed key, and return it.

    Missing keys become nulls. Declared fields keep their types; undeclared fields are stored as strings.
    """
    spark = raw_files.sparkSession
    table_path = files.qualify_path(spark, table_path)
    pages = page_files(raw_files).select("run_date", "file_name", "content")
    with swap.staging_folder(table_path.rpartition("/")[0]) as staging:
        records = filter_record_rows(
            materialize(decode_pages(pages, keep_undeclared=True), f"{staging}/records")
        )
        wide_df = records.select(
            *SOURCE_COLUMNS, *RECORD_FIELDS, *build_undeclared_columns(records)
        )
        wide_df.write.parquet(f"{staging}/wide")
        swap.swap_in(f"{staging}/wide", table_path, partial(trees.move_folder, spark))
    return spark.read.schema(wide_df.schema).parquet(table_path)


def unpivot_extra_columns(wide_df: DataFrame) -> DataFrame:
    """Unpivot the extra columns of a wide table into one ``field``/``value`` row per non-null value."""
    return wide_df.select(
        *SOURCE_COLUMNS, F.inline(non_null_field_entries(list_extra_columns(wide_df)))
    )

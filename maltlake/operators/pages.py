"""Parse and validate raw files, given as rows of ``run_date``, ``file_name`` and ``content``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions import json_text
from maltlake.functions.dates import to_utc_date
from maltlake.model import RECORD_FIELDS
from maltlake.operators.conform import cast_fields
from maltlake.operators.ranking import with_row_number
from maltlake.storage.raw import PAGE_NUMBER_PATTERN, PAGE_SUFFIX
from maltlake.storage.scratch import checkpoint

FILES_PER_GROUP = 10

# Map column that holds a record's undeclared fields.
UNDECLARED_FIELDS_COLUMN = "other_fields"

# Keys required by the silver layer. Missing keys are reported in this order.
REQUIRED_KEYS = ("country", "state", "city", "name", "brewery_type")


def page_files(raw_files: DataFrame) -> DataFrame:
    """Return only the page files, excluding leftover files such as ``*.json.tmp``."""
    return raw_files.filter(F.col("file_name").endswith(PAGE_SUFFIX))


def file_group_label(file_no: Column, files_per_group: int = FILES_PER_GROUP) -> Column:
    """Return a file's ``part`` label: the number of the first file in its group, as a string."""
    return (file_no - file_no % files_per_group).cast("string")


def decode_pages(
    pages: DataFrame,
    content_col: str = "content",
    extra_fields: Sequence[str] = (),
    keep_undeclared: bool = False,
) -> DataFrame:
    """Parse the JSON in ``content_col`` into one typed row per record, with its ``position`` in the page.

    A page without records still yields one row with a null position; ``readable`` distinguishes an empty array
    from content that is not an array of objects. A single pass therefore yields both records and parse status.
    With ``keep_undeclared``, fields without a column of their own are kept in the ``other_fields`` map.
    """
    passthrough_cols = [column for column in pages.columns if column != content_col]
    fields = [*RECORD_FIELDS, *extra_fields]
    records = (
        json_text.parse_objects(content_col)
        if keep_undeclared
        else json_text.parse_records(content_col, fields)
    )
    parsed = pages.select(*passthrough_cols, records.alias("records")).withColumn(
        "readable", F.col("records").isNotNull()
    )
    exploded = parsed.select(
        *passthrough_cols,
        "readable",
        F.posexplode_outer("records").alias("position", "record"),
    )
    field_exprs = [F.col("record")[field].alias(field) for field in fields]
    if keep_undeclared:
        field_exprs.append(
            F.map_filter("record", lambda key, _: ~key.isin(fields)).alias(
                UNDECLARED_FIELDS_COLUMN
            )
        )
    return cast_fields(
        exploded.select(*passthrough_cols, "readable", "position", *field_exprs)
    )


def filter_record_rows(decoded: DataFrame) -> DataFrame:
    """Return the records from ``decode_pages``, dropping placeholder rows for empty or unreadable pages."""
    return decoded.filter(F.col("position").isNotNull()).drop("readable")


def validate_page_files(raw_files: DataFrame) -> DataFrame:
    """Return each page file's validation status and whether all pages for its run date are readable."""
    with_counts = page_files(raw_files).withColumn(
        "records", json_text.count_objects("content")
    )
    status = (
        F.when(F.col("records") > 0, "ok")
        .when(F.col("records") == 0, "empty")
        .when(~json_text.is_json("content"), "malformed")
        .when(json_text.is_array("content"), "not_objects")
        .otherwise("not_array")
    )
    file_statuses = checkpoint(
        with_counts.select("run_date", "file_name", status.alias("status"), "records")
    )
    daily_statuses = file_statuses.groupBy("run_date").agg(
        F.bool_and(F.col("records").isNotNull()).alias("day_readable")
    )
    # Safe to broadcast: there is one row per calendar day, regardless of data volume.
    return file_statuses.join(F.broadcast(daily_statuses), "run_date")


def validate_file_groups(
    raw_files: DataFrame,
    required_keys: Sequence[str] = REQUIRED_KEYS,
    files_per_group: int = FILES_PER_GROUP,
) -> DataFrame:
    """Check each group of consecutive page files for unreadable files and ``required_keys`` that no object has."""
    parsed = page_files(raw_files).select(
        "run_date", "file_name", json_text.parse_objects("content").alias("objects")
    )
    keys = F.flatten(F.transform("objects", F.map_keys))
    summaries = parsed.select(
        "run_date",
        "file_name",
        F.array_size("objects").alias("records"),
        F.array_intersect(F.lit(list(required_keys)), keys).alias("found"),
    )
    numbered = with_row_number(
        checkpoint(summaries), ["run_date"], ["file_name"], "file_no"
    )
    record_count = F.coalesce(F.sum("records"), F.lit(0))
    missing_keys = [
        F.when((record_count > 0) & ~F.bool_or(F.array_contains("found", key)), key)
        for key in required_keys
    ]
    groups = numbered.groupBy(
        "run_date", file_group_label(F.col("file_no"), files_per_group).alias("part")
    ).agg(
        F.count("*").cast("int").alias("files"),
        F.count_if(F.col("records").isNull()).cast("int").alias("unreadable"),
        record_count.alias("records"),
        F.concat_ws(",", *missing_keys).alias("missing"),
    )
    failed = (F.col("unreadable") > 0) | (F.col("missing") != "")
    return groups.withColumn(
        "verdict",
        F.when(failed, "failed").when(F.col("records") == 0, "skipped").otherwise("ok"),
    )


def detect_schema_drift(raw_files: DataFrame) -> DataFrame:
    """Count objects and files per day, field and JSON type, flagging known fields and new field/type pairs."""
    objects = page_files(raw_files).withColumn(
        "members", F.explode(json_text.member_types("content"))
    )
    field_types = objects.select(
        "run_date", "file_name", F.explode("members").alias("field", "json_type")
    )
    daily_counts = field_types.groupBy("run_date", "field", "json_type").agg(
        F.count("*").alias("objects"), F.count_distinct("file_name").alias("files")
    )
    first_seen = F.min("run_date").over(Window.partitionBy("field", "json_type"))
    return daily_counts.withColumns(
        {
            "known": F.col("field").isin(*RECORD_FIELDS),
            "is_new": F.col("run_date") == first_seen,
        }
    )


def find_landing_gaps(raw_files: DataFrame) -> DataFrame:
    """Count each day's missing pages (below the highest page number), late-arriving pages and leftover files.

    A missing page causes no read error, so the silver layer cannot detect it. File contents are not read.
    """
    page_number = F.regexp_extract("file_name", PAGE_NUMBER_PATTERN, 1).try_cast("long")
    is_page = F.col("file_name").endswith(PAGE_SUFFIX)
    daily_stats = raw_files.groupBy("run_date").agg(
        F.count_if(is_page).alias("page_files"),
        F.coalesce(F.max(page_number), F.lit(0)).alias("last_page"),
        F.count_distinct(F.nullif(page_number, F.lit(0))).alias("numbered"),
        F.count_if(is_page & (to_utc_date("landed_at") > F.col("run_date"))).alias(
            "late_files"
        ),
        F.count_if(~is_page).alias("leftover_files"),
    )
    return daily_stats.withColumn(
        "missing_pages", F.col("last_page") - F.col("numbered")
    ).drop("numbered")

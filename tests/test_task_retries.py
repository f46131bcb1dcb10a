"""Tests that retries of partially completed tasks, e.g. after executor loss, do not affect job output or metrics."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from maltlake.storage.raw import write_raw_files
from tests.support import (
    DAY_1,
    SILVER_FACT_SCHEMA,
    to_multiset,
    make_fact_row,
    read_files,
    table,
)


def fail_first_task_attempt(df):
    """Return the same rows, but make each task fail on its first attempt after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_raw_pages_are_written_once(spark, lake):
    page_number = F.col("id").cast("string")
    pages_df = spark.range(50).select(
        F.lit("day"), page_number, page_number, F.lit(True)
    )
    written_df = write_raw_files(
        fail_first_task_attempt(
            pages_df.toDF("folder", "file_name", "content", "ready")
        ),
        lake.raw,
    )
    assert written_df.count() == 50
    assert read_files(f"{lake.raw}/day") == {
        str(page): str(page).encode() for page in range(50)
    } | {"_READY": b""}


def test_rows_are_stored_and_counted_once(spark, lake):
    df = table(spark, SILVER_FACT_SCHEMA, [make_fact_row(str(i)) for i in range(50)])
    assert lake.fact.replace(fail_first_task_attempt(df), DAY_1, shuffle=False) == {
        DAY_1: 50
    }
    assert to_multiset(lake.fact.read()) == to_multiset(df)


def test_filtered_out_rows_are_counted_once(spark, lake):
    df = table(
        spark,
        SILVER_FACT_SCHEMA,
        [make_fact_row(str(i), city="a" if i % 5 else None) for i in range(50)],
    )
    is_city_null = F.col("city").isNull()
    counts = lake.fact.replace_and_tally(
        fail_first_task_attempt(df), DAY_1, {"misses": is_city_null}, only=~is_city_null
    )
    assert counts == {DAY_1: {"misses": 10, "stored": 40}}
    assert lake.fact.read().count() == 40

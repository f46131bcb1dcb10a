import random

from pyspark.sql import functions as F
from maltlake.jobs.quality import IdSketches, write_run_metrics
from tests.support import (
    DAY_1,
    DAY_2,
    SILVER_FACT_SCHEMA,
    entry,
    make_fact_row,
    records,
    table,
)


def test_rerun_overwrites_metrics_for_its_batch_only(spark, tmp_path):
    write_run_metrics(records(spark, [entry("A"), entry(None, batch=DAY_2)]), tmp_path)
    metrics = write_run_metrics(
        records(spark, [entry("A"), entry("A", city="campinas"), entry("B")]), tmp_path
    )
    assert sorted(metrics.read().collect()) == [
        (DAY_1, 1, 3, 0, 1, 2, 1),
        (DAY_2, 1, 1, 1, 0, 0, 0),
    ]


def test_stored_sketches_estimate_distinct_ids_within_tolerance(spark, tmp_path):
    def make_ids_df(day, start, end):
        ids_df = spark.range(start, end).select(
            F.lit(day), F.lit("big"), F.col("id").cast("string")
        )
        return ids_df.toDF("batch", "country", "id")

    edge_case_rows = [
        make_fact_row("A", country=None),
        *[make_fact_row("B", country="", id="")] * 2,
    ]
    sketches = IdSketches(spark, tmp_path)
    sketches.add(
        make_ids_df(DAY_1, 0, 200_000).union(
            table(spark, SILVER_FACT_SCHEMA, edge_case_rows).select(
                "batch", "country", "id"
            )
        )
    )
    sketches.add(
        make_ids_df(DAY_2, 150_000, 250_000).union(make_ids_df(DAY_2, 150_000, 160_000))
    )
    exact_counts = {
        (DAY_1, None): (0, 0),
        (DAY_1, ""): (1, 1),
        (DAY_1, "big"): (200e3, 200e3),
        (DAY_2, "big"): (100e3, 250e3),
    }
    estimates = {row[:2]: row[2:] for row in sketches.estimates().collect()}
    assert estimates.keys() == exact_counts.keys()
    for key, counts in exact_counts.items():
        assert all(
            abs(estimate - count) <= 0.03 * count
            for estimate, count in zip(estimates[key], counts, strict=True)
        )

"""Jobs that store data quality results alongside the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltlake.jobs.reports import DayReport
from maltlake.operators.calendar import collect_distinct_dates
from maltlake.operators.mappings import (
    ACCEPTED,
    REJECTED,
    Mappings,
    mapped_name,
    route_records,
)
from maltlake.operators.profiles import reconcile_record_counts
from maltlake.storage.batches import BatchTable, Days
from maltlake.storage.scratch import checkpoint

METRICS_SCHEMA = "batch date, pages long, records_in long, rejected long, removed long, kept long, gold_groups long"

# 2**14 registers give a standard error of 0.8 percent and use at most 16 KiB per sketch.
HLL_LG_CONFIG_K = 14


class Quarantine:
    """Records partitioned by batch into ``output=accepted`` (mapped values) and ``output=rejected`` (raw values).

    Both outputs are written in one pass without a shuffle and are replaced together.
    """

    def __init__(
        self, spark: SparkSession, folder: str, record_schema: StructType
    ) -> None:
        schema = StructType(
            [*record_schema, *StructType.fromDDL("reasons string, output string")]
        )
        self.table = BatchTable(spark, folder, schema, ["output"])

    def sort_out(self, records: DataFrame, mappings: Mappings) -> list[DayReport]:
        """Route ``records`` to the two outputs, overwriting their batches. Report fully rejected batches as failed."""
        is_accepted = F.col("output") == ACCEPTED
        values = {
            name: F.when(is_accepted, F.col(mapped_name(name))).otherwise(F.col(name))
            for name in mappings
        }
        routed_df = (
            route_records(records, mappings)
            .withColumns(values)
            .select(self.table.schema.names)
        )
        row_counts = self.table.replace(
            routed_df, collect_distinct_dates(records), shuffle=False
        )
        accepted_counts = dict(
            self.accepted(row_counts).groupBy("batch").count().collect()
        )

        reports = [
            DayReport(day, records=count, stored=accepted_counts.get(day, 0))
            for day, count in row_counts.items()
        ]
        for report in reports:
            report.rejected = report.records - report.stored
            if not report.stored:
                report.fail(f"all {report.records} records were rejected as incomplete")
        return reports

    def accepted(self, batches: Days | None = None) -> DataFrame:
        """Return the records that passed validation for silver."""
        return (
            self.table.read(batches)
            .filter(F.col("output") == ACCEPTED)
            .drop("output", "reasons")
        )

    def rejected(self, batches: Days | None = None) -> DataFrame:
        """Return the rejected records with their ``reasons``."""
        return (
            self.table.read(batches).filter(F.col("output") == REJECTED).drop("output")
        )


def write_run_metrics(records: DataFrame, folder: str) -> BatchTable:
    """Write one row of reconciled record counts per batch; a rerun overwrites the batch's row."""
    table = BatchTable(records.sparkSession, folder, METRICS_SCHEMA)
    metrics = checkpoint(reconcile_record_counts(records))
    table.replace(metrics, collect_distinct_dates(metrics))
    return table


class IdSketches:
    """HyperLogLog sketches of directory ids per batch and country, retained after the source batches are deleted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = BatchTable(spark, folder, "batch date, country string, ids binary")

    def add(self, fact: DataFrame) -> None:
        """Write or overwrite the sketches for the batches in ``fact``."""
        # Hash the ids first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.col("id").isNotNull(), F.xxhash64("id")), HLL_LG_CONFIG_K
        )
        self.table.replace(
            fact.groupBy("batch", "country").agg(sketch.alias("ids")),
            collect_distinct_dates(fact),
        )

    def estimates(self) -> DataFrame:
        """Estimate per-batch and cumulative distinct id counts by country, using only the stored sketches."""
        cumulative_sketch = F.hll_union_agg("ids").over(
            Window.partitionBy("country").orderBy("batch")
        )
        return self.table.read().select(
            "batch",
            "country",
            F.hll_sketch_estimate("ids").alias("ids_in_batch"),
            F.hll_sketch_estimate(cumulative_sketch).alias("ids_to_date"),
        )

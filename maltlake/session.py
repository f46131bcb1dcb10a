"""SparkSession setup and job execution helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_ROWS_PER_CHUNK = 10_000

# Adaptive query execution splits skewed join and output partitions. The two size settings are low because each output
# directory is costly for a task to write, while input files are cheap to open. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("maltlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` to use the cluster's full parallelism.

    Spark sizes partitions by bytes. Use this for small rows that are expensive to process, such as file paths to open.
    """
    return df.repartition(get_parallelism(df.sparkSession), F.xxhash64(*keys))


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values on the executors and stream the rows it yields in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(*row.values())
        )
        for chunk in batched(output_rows, _ROWS_PER_CHUNK):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return df.mapInArrow(flat_map_batches, schema)


def for_each_row(df: DataFrame, func: Callable[..., object]) -> None:
    """Call ``func`` with each row's values on the executors. Task retries call it again for the same rows."""

    def process_row(*values: object) -> tuple:
        func(*values)
        return ()

    flat_map_rows(
        repartition_for_parallelism(df, *df.columns), process_row, "unused int"
    ).write.format("noop").mode("append").save()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(
            [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in spark_schema
            ]
        )
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as the dates a job should process."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    if not records:
        return empty_table(spark, spark_schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

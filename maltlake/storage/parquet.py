"""Utilities for Parquet tables whose schema and partitioning are not known in advance."""

from __future__ import annotations

import re
import shutil
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from maltlake.errors import LakeError
from maltlake.storage import files, trees

NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"

# Use Hadoop's raw local file system to skip ``.crc`` files. Disabling the cache scopes it to a single write.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_COPY_ROW_GROUP_SIZE = 65_536


class TableLayout(NamedTuple):
    """The merged schema and partitioning of a stored table.

    ``folder_columns`` are partition columns for every file; ``mixed_columns`` are partition columns for only some.
    """

    schema: StructType
    folder_columns: tuple[str, ...]
    mixed_columns: tuple[str, ...]


def read_table_layouts(
    spark: SparkSession, paths: Sequence[str], file_filter: Callable[[str], bool] = bool
) -> dict[str, TableLayout]:
    """Return the layout of each Parquet file or folder in ``paths`` that has a data file.

    Schemas can differ between files, so they are merged from the footers of all files that match ``file_filter``.
    Partition columns are typed as strings, because type inference would read a state named ``07`` as 7.
    """
    results = trees.visit_files(
        spark,
        paths,
        lambda path, file: _read_file_schema(path, file) if file_filter(file) else None,
    )
    schemas_by_path = defaultdict(list)
    for _, path, serialized in sorted(
        (-len(serialized), path, serialized)
        for path, serialized in results
        if serialized
    ):
        schemas_by_path[path].append(pa.ipc.read_schema(pa.py_buffer(serialized)))
    return {
        path: _merge_file_schemas(path, schemas_by_path[path])
        for path in paths
        if path in schemas_by_path
    }


def write_partitioned(
    df: DataFrame, folder: str, partition_columns: Sequence[str]
) -> None:
    """Write ``df`` to a new ``folder``, given as a URI, partitioned by ``partition_columns``.

    Hadoop's checksum sidecar files are disabled on mounted file systems: they double the file count and do not
    protect data files that are later moved individually. ``create_checksum_reader`` verifies page checksums instead.
    """
    options = _NO_CHECKSUM_FILE_OPTIONS if folder.startswith("file:") else {}
    df.write.options(**options).partitionBy(*partition_columns).parquet(folder)


def create_checksum_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Create a reader that fails on a Parquet page checksum mismatch. Pages without a checksum are not verified."""
    return spark.read.schema(schema).option(
        "parquet.page.verify-checksum.enabled", True
    )


def read_external_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_columns: Sequence[str],
    mixed_columns: Sequence[str],
) -> DataFrame:
    """Read a table that another tool wrote or appended to, parsing partition values from each file's path.

    Arrow writes an empty string partition as ``state=``, which Spark's partition discovery rejects.
    """

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    def extract_partition_value(name: str) -> Column:
        uri = percent_decode(F.col("_metadata.file_path"))
        pattern = f".*/{re.escape(name)}=([^/]*)/"
        value = F.nullif(
            percent_decode(F.regexp_extract(uri, pattern, 1)),
            F.lit(NULL_PARTITION_LABEL),
        ).cast(schema[name].dataType)
        return (
            F.when(uri.rlike(pattern), value).otherwise(F.col(name))
            if name in mixed_columns
            else value
        )

    data_schema = StructType(
        [field for field in schema if field.name not in partition_columns]
    )
    df = (
        create_checksum_reader(spark, data_schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
    return df.withColumns(
        {
            name: extract_partition_value(name)
            for name in (*partition_columns, *mixed_columns)
        }
    )


def copy_excluding_rows(
    source: str, target: str, excluded_indices: Sequence[int]
) -> int:
    """Copy a Parquet file in chunks, skipping the rows at ``excluded_indices``, and return the output row count."""
    with files.open_for_reading(source) as source_file, files.open_for_writing(
        target
    ) as sink:
        reader = pq.ParquetFile(
            source_file,
            page_checksum_verification=True,
            coerce_int96_timestamp_unit="us",
        )
        if not excluded_indices:
            source_file.seek(0)
            shutil.copyfileobj(source_file, sink)
            return reader.metadata.num_rows
        keep_mask, offset = np.ones(reader.metadata.num_rows, bool), 0
        keep_mask[list(excluded_indices)] = False
        has_int96 = any(column.physical_type == "INT96" for column in reader.schema)
        options = {
            "write_page_checksum": True,
            "use_deprecated_int96_timestamps": has_int96,
        }
        with pq.ParquetWriter(sink, reader.schema_arrow, **options) as writer:
            for record_batch in reader.iter_batches(
                _COPY_ROW_GROUP_SIZE, use_threads=False
            ):
                batch_mask = keep_mask[offset : offset + len(record_batch)]
                if batch_mask.any():
                    writer.write_batch(record_batch.filter(batch_mask))
                offset += len(record_batch)
        return int(keep_mask.sum())


def empty_parquet_bytes(schema: StructType) -> bytes:
    """Return the bytes of a Parquet file with the given schema and no rows."""
    sink = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(schema).empty_table(), sink)
    return sink.getvalue().to_pybytes()


def _read_file_schema(table_path: str, file_path: str) -> bytes:
    """Return a file's serialized Arrow schema, with its partition column names as the only metadata."""
    try:
        schema = files.parquet_schema(file_path)
    except (OSError, ValueError) as error:
        raise LakeError(f"{file_path} cannot be read as Parquet: {error}") from error
    keys = (
        folder.partition("=")[0]
        for folder in file_path.removeprefix(table_path).split("/")[:-1]
        if "=" in folder
    )
    return schema.with_metadata({"levels": "/".join(keys)}).serialize().to_pybytes()


def _merge_file_schemas(
    table_path: str, file_schemas: Sequence[pa.Schema]
) -> TableLayout:
    partition_specs = [
        file_schema.metadata[b"levels"].decode().split("/")
        for file_schema in file_schemas
    ]
    partition_types = dict.fromkeys(
        (name for spec in partition_specs for name in spec if name), StringType()
    )
    data_types: dict[str, DataType] = {}
    for field in (
        f
        for file_schema in file_schemas
        for f in from_arrow_schema(file_schema)
        if f.name not in partition_types
    ):
        known_type = data_types.get(field.name, NullType())
        if known_type == NullType():
            data_types[field.name] = field.dataType
        elif field.dataType not in (known_type, NullType()):
            raise LakeError(
                f"the files of {table_path} hold {field.name} both as {known_type} and as {field.dataType}"
            )
    common_keys = tuple(
        name
        for name in partition_types
        if all(name in spec for spec in partition_specs)
    )
    schema = StructType(
        [
            StructField(name, data_type)
            for name, data_type in (data_types | partition_types).items()
        ]
    )
    return TableLayout(
        schema,
        common_keys,
        tuple(name for name in partition_types if name not in common_keys),
    )

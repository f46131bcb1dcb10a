"""Parquet tables that are partitioned by batch and overwritten one batch at a time."""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltlake.errors import LakeError
from maltlake.session import empty_table, flat_map_rows, repartition_for_parallelism
from maltlake.storage import files, swap, trees
from maltlake.storage.parquet import (
    TableLayout,
    create_checksum_reader,
    copy_excluding_rows,
    read_external_table,
    read_table_layouts,
    write_partitioned,
)

Days = date | str | Iterable[date | str]

# Named metrics, summed over the rows of each batch.
BatchCounts = dict[date, dict[str, int]]

# Columns that identify a row's physical location, mapped to Spark's file metadata fields.
LOCATION = {
    "_file": "_metadata.file_path",
    "_file_size": "_metadata.file_size",
    "_row": "_metadata.row_index",
}


def normalize_days(days: Days) -> list[date]:
    """Convert one or more dates or ``YYYY-MM-DD`` strings to a sorted list of distinct dates."""
    requested_days = [days] if isinstance(days, date | str) else days
    date_strings = {
        str(day.date() if isinstance(day, datetime) else day) for day in requested_days
    }
    invalid = sorted(text for text in date_strings if _parse_iso_date(text) is None)
    if invalid:
        raise LakeError(f"not days of the form YYYY-MM-DD: {invalid}")
    return sorted(map(date.fromisoformat, date_strings))


def batch_folder_name(batch: date | str) -> str:
    """Return the batch's partition folder name, URL-encoding the value to prevent path traversal."""
    return f"batch={quote(str(batch), safe='')}"


class BatchReader(NamedTuple):
    """The ``columns`` of each batch that has a data file, and a function to ``read`` any of those batches."""

    columns: dict[date, list[str]]
    read: Callable[[Days], DataFrame]


class BatchTable:
    """A table laid out as ``<root>/batch=YYYY-MM-DD/...``, read and overwritten in whole batches.

    A single Spark job stages multiple batches; each is then swapped in separately.
    """

    data_folder = ""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_columns: Sequence[str] = (),
    ) -> None:
        """``schema`` defines the columns of a missing batch; existing batches are read with their stored columns."""
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_columns = tuple(partition_columns)

    def path(self, batch: date | str) -> str:
        """Return the path of the batch's data folder."""
        return f"{self.root}/{batch_folder_name(batch)}{self.data_folder}"

    def batches(self) -> list[date]:
        """List the stored batches in date order."""
        labels = (
            unquote(name.removeprefix("batch="))
            for name in swap.list_current_folders(self.root, "batch=")
        )
        return [day for day in map(_parse_iso_date, labels) if day]

    def is_ready(self, batch: date) -> bool:
        """Return whether a job completed the batch and marked it ready for the next stage."""
        return swap.is_ready(f"{self.root}/{batch_folder_name(batch)}")

    def mark_ready(self, batch: date) -> None:
        """Add the ready marker to a batch that was written without one."""
        swap.mark_ready(f"{self.root}/{batch_folder_name(batch)}")

    def withdraw(self, batch: date) -> None:
        """Remove a batch from the table. Like an overwritten batch, it is retained as a superseded version."""
        swap.withdraw(f"{self.root}/{batch_folder_name(batch)}")

    def open(self, batches: Days) -> BatchReader:
        """Read the footers of ``batches`` once, so a job can validate their columns and then read a subset."""
        paths = {
            day: path
            for day in normalize_days(batches)
            if (path := self._live_path(day))
        }
        layouts = read_table_layouts(self.spark, list(paths.values()))
        data_paths = {day: path for day, path in paths.items() if path in layouts}

        def read(days: Days) -> DataFrame:
            selected_paths = (
                data_paths[day] for day in normalize_days(days) if day in data_paths
            )
            return self._decode(
                self._scan_layouts({path: layouts[path] for path in selected_paths})
            )

        return BatchReader(
            {day: layouts[path].schema.names for day, path in data_paths.items()}, read
        )

    def read(self, batches: Days | None = None) -> DataFrame:
        """Read the given batches (all by default) without listing or opening any other batch's folder."""
        return self._decode(self._scan_batches(batches))

    def read_located(self, batches: Days) -> DataFrame:
        """Read the given batches with the ``LOCATION`` metadata columns added."""
        reader = self.open(batches)
        location_cols = {name: F.col(source) for name, source in LOCATION.items()}
        if not reader.columns:
            return empty_table(self.spark, self.schema).withColumns(
                dict.fromkeys(LOCATION, F.lit(None))
            )
        scans = (reader.read(day).withColumns(location_cols) for day in reader.columns)
        return reduce(lambda left, right: left.unionByName(right, True), scans)

    def row_counts(self, batches: Days) -> dict[date, int]:
        """Return the stored row count for each of ``batches``, in date order."""
        days = normalize_days(batches)
        return count_rows_per_batch(self.read(days), days)

    def replace(
        self,
        df: DataFrame,
        batches: Days,
        *,
        ready: bool = True,
        shuffle: bool = True,
        expected_rows: Mapping[date, int] | None = None,
        keep_columns: bool = False,
    ) -> dict[date, int]:
        """Overwrite each of ``batches`` with its rows from ``df`` and return the row count written per batch.

        Batches with no input rows are left unchanged. If ``shuffle`` is false, rows are written without
        repartitioning. If ``expected_rows`` is given, the staged files are read back first and any row count mismatch
        aborts the entire overwrite. If ``keep_columns`` is true, so does dropping an existing column.
        """
        days = normalize_days(batches)
        with swap.staging_folder(self.root) as staging:
            batch_counts = self._stage(df, days, f"{staging}/rows", shuffle, {}, None)
            written_counts = {
                day: counts["stored"] for day, counts in batch_counts.items()
            }
            if expected_rows is not None:
                staged_df = self._scan(
                    [f"{staging}/rows/{batch_folder_name(day)}" for day in days]
                )
                _validate_staged_counts(
                    count_rows_per_batch(staged_df, days), expected_rows
                )
            if keep_columns:
                _validate_staged_columns(
                    self.open(days).columns, self._encode(df).columns
                )
            self._swap_in(staging, batch_counts, ready)
        return written_counts

    def replace_and_tally(
        self,
        df: DataFrame,
        batches: Days,
        metrics: Mapping[str, Column],
        *,
        only: Column | None = None,
        ready: bool = True,
    ) -> BatchCounts:
        """Overwrite batches like ``replace`` and sum ``metrics`` per batch in the same pass.

        ``only`` filters the rows written, but not the rows that ``metrics`` are summed over. Each batch's result
        also includes ``stored``, the number of rows written.
        """
        with swap.staging_folder(self.root) as staging:
            batch_counts = self._stage(
                df, normalize_days(batches), f"{staging}/rows", True, metrics, only
            )
            self._swap_in(staging, batch_counts, ready)
        return batch_counts

    def amend(
        self, df: DataFrame, batches: Days, *, carried: DataFrame, without: DataFrame
    ) -> dict[date, int]:
        """Overwrite batches with ``df`` plus copies of existing files, excluding the rows in ``without``.

        ``carried`` and ``without`` both come from ``read_located``, and every file that either references is copied.
        Tasks copy the files directly, which avoids shuffling or sorting their rows.
        """
        days = normalize_days(batches)
        refs = (
            carried.select("batch", "_file")
            .distinct()
            .unionByName(without.select("batch", "_file", "_row"), True)
        )
        files_df = (
            refs.filter(F.col("batch").isin(days))
            .groupBy("batch", "_file")
            .agg(F.collect_set("_row"))
        )
        with swap.staging_folder(self.root) as staging:
            batch_counts = self._stage(df, days, f"{staging}/rows", True, {}, None)
            copy = partial(_stage_copy, staging, self.data_folder)
            copied_df = flat_map_rows(
                repartition_for_parallelism(files_df, "_file"),
                copy,
                "batch date, rows long",
            )
            for day, count in copied_df.groupBy("batch").agg(F.sum("rows")).collect():
                batch_counts[day]["stored"] += count
            self._swap_in(staging, batch_counts, True)
        return {day: counts["stored"] for day, counts in batch_counts.items()}

    def _encode(self, df: DataFrame) -> DataFrame:
        """Convert rows to their storage representation."""
        return df

    def _decode(self, encoded_df: DataFrame) -> DataFrame:
        """Undo ``_encode``."""
        return encoded_df

    def _distribute(self, encoded_df: DataFrame) -> DataFrame:
        """Rebalance so each small partition goes to one task and skewed partitions are split across tasks."""
        return encoded_df.hint("rebalance", "batch", *self.partition_columns)

    def _write(self, encoded_df: DataFrame, folder: str) -> None:
        write_partitioned(encoded_df, folder, ["batch", *self.partition_columns])

    def _stage(
        self,
        df: DataFrame,
        days: Sequence[date],
        folder: str,
        shuffle: bool,
        metrics: Mapping[str, Column],
        only: Column | None,
    ) -> BatchCounts:
        if not days:
            return {}
        encoded_df = self._encode(df.filter(F.col("batch").isin(days)))
        is_stored = F.lit(True) if only is None else only
        metrics = {**metrics, "stored": is_stored}
        sum_exprs = (
            F.sum(F.when(F.col("batch") == day, metric.cast("long"))).alias(
                f"{day} {name}"
            )
            for day in days
            for name, metric in metrics.items()
        )
        output_df = self._distribute(encoded_df) if shuffle else encoded_df
        # Observe metrics in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        self._write(
            output_df.observe(observation, *sum_exprs).filter(is_stored), folder
        )
        has_metrics = only is not None or files.list_folder_names(folder, "batch=")
        observed = observation.get if has_metrics else {}
        return {
            day: {name: observed.get(f"{day} {name}") or 0 for name in metrics}
            for day in days
        }

    def _swap_in(self, staging: str, batch_counts: BatchCounts, ready: bool) -> None:
        move = partial(trees.move_folder, self.spark)
        for name in (
            batch_folder_name(day)
            for day, counts in batch_counts.items()
            if counts["stored"]
        ):
            move(f"{staging}/rows/{name}", f"{staging}/{name}{self.data_folder}")
            if ready:
                swap.mark_ready(f"{staging}/{name}")
            swap.swap_in(f"{staging}/{name}", f"{self.root}/{name}", move)

    def _live_path(self, batch: date) -> str | None:
        folder = swap.resolve_current_path(f"{self.root}/{batch_folder_name(batch)}")
        return folder and folder + self.data_folder

    def _scan_batches(
        self, batches: Days | None, only: Callable[[str], bool] = bool
    ) -> DataFrame:
        days = self.batches() if batches is None else normalize_days(batches)
        return self._scan([path for path in map(self._live_path, days) if path], only)

    def _scan(
        self, paths: Sequence[str], only: Callable[[str], bool] = bool
    ) -> DataFrame:
        """Scan ``paths`` using the schemas of files that match ``only``. The caller must filter out other files."""
        return self._scan_layouts(read_table_layouts(self.spark, paths, only))

    def _scan_layouts(self, layouts: Mapping[str, TableLayout]) -> DataFrame:
        if not layouts:
            return empty_table(self.spark, self.schema)
        schema = self._joint_schema(layout.schema for layout in layouts.values())
        scans, paths_by_base = [], defaultdict(list)
        for path, (_, partition_columns, mixed_columns) in layouts.items():
            if partition_columns == self.partition_columns and not mixed_columns:
                paths_by_base[
                    posixpath.dirname(path.removesuffix(self.data_folder))
                ].append(path)
            else:
                scans.append(
                    read_external_table(
                        self.spark,
                        path,
                        schema,
                        ["batch", *partition_columns],
                        mixed_columns,
                    )
                )
        for base_path, paths in paths_by_base.items():
            scans.append(
                create_checksum_reader(self.spark, schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
        return reduce(DataFrame.unionByName, scans).to(schema)

    def _joint_schema(self, schemas: Iterable[StructType]) -> StructType:
        """Merge the stored batch schemas. Columns declared by the table come first and use their declared types."""
        stored_fields = {field.name: field for schema in schemas for field in schema}
        declared = [
            field
            for field in self.schema.toNullable()
            if field.name in ("batch", *stored_fields)
        ]
        return StructType(
            declared
            + [
                field
                for name, field in stored_fields.items()
                if name not in self.schema.names
            ]
        )


def count_rows_per_batch(df: DataFrame, days: Sequence[date]) -> dict[date, int]:
    """Count the rows in each batch of ``df``, reporting 0 for any of ``days`` that has no rows."""
    return dict.fromkeys(days, 0) | dict(df.groupBy("batch").count().collect())


def _stage_copy(
    staging: str, data_folder: str, day: date, url: str, dropped: Sequence[int]
) -> list[tuple[date, int]]:
    """Copy a file into the staged batch via a temporary path, so a failed task leaves no partial file in the batch."""
    source = unquote(url)
    temp_path = f"{staging}/{files.generate_unique_name()}"
    batch_dir = batch_folder_name(day)
    row_count = copy_excluding_rows(source, temp_path, dropped)
    if row_count:
        files.move(
            temp_path,
            f"{staging}/rows/{batch_dir}/{source.rpartition(f'/{batch_dir}{data_folder}/')[2]}",
        )
    return [(day, row_count)]


def _validate_staged_counts(
    actual: Mapping[date, int], expected: Mapping[date, int]
) -> None:
    errors = [
        f"{day} has {actual[day]} rows instead of {expected[day]}"
        for day in actual
        if actual[day] != expected[day]
    ]
    if errors:
        raise LakeError(
            f"nothing was replaced, because in the staged files {', '.join(errors)}"
        )


def _validate_staged_columns(
    stored: Mapping[date, Sequence[str]], staged: Sequence[str]
) -> None:
    missing_columns = sorted(
        {column for columns in stored.values() for column in columns} - set(staged)
    )
    if missing_columns:
        raise LakeError(
            f"nothing was replaced, because the staged files lack the stored columns {missing_columns}"
        )


def _parse_iso_date(text: str) -> date | None:
    try:
        day = date.fromisoformat(text)
    except ValueError:
        return None
    return day if day.isoformat() == text else None

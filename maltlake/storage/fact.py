"""Storage for the silver fact table."""

from __future__ import annotations

from hashlib import sha1
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.model import FACT_SCHEMA
from maltlake.storage import files, swap, trees
from maltlake.storage.batches import BatchTable, Days
from maltlake.storage.parquet import NULL_PARTITION_LABEL

PARTITION_COLUMNS = ("country", "state")

# Partition values that are valid folder names on every file system and that Spark reads back unchanged.
_SAFE_VALUE_PATTERN = r"\A[A-Za-z0-9][\w.-]{0,119}\z"
_EMPTY_PARTITION_LABEL = "__empty__"


class FactTable(BatchTable):
    """Records stored as ``<root>/batch=YYYY-MM-DD/country=.../state=.../*.parquet``.

    Some values are unsafe in a partition path: Spark reads ``''`` back as null, and long strings exceed
    the file name length limit. These values get a placeholder in the path, and the original is stored in a
    ``country_text`` or ``state_text`` data column. ``read`` restores the original value.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, FACT_SCHEMA, PARTITION_COLUMNS)

    def read_country(self, batches: Days, country: str | None) -> DataFrame:
        """Read one country's rows from the given batches, pruning all other country partitions."""
        target = F.lit(country).cast("string")
        country_col = F.col("country")
        encoded_df = self._scan_batches(
            batches, lambda file_path: _may_contain_country(file_path, country)
        )
        partition_df = encoded_df.filter(
            country_col.eqNullSafe(target) | (country_col == _partition_label(target))
        )
        return self._decode(partition_df).filter(
            target.rlike(_SAFE_VALUE_PATTERN) | country_col.eqNullSafe(target)
        )

    def append(self, df: DataFrame, delivery_id: str) -> None:
        """Append the rows of ``df`` to their batches exactly once per ``delivery_id``, so retries are idempotent.

        The files are first committed to a delivery folder in a single rename, then moved into the batches.
        The empty folder remains as a commit marker; a retry only moves any files still left in it.
        A batch that receives rows loses its ready marker, because it may now contain duplicates.
        """
        delivery_path = f"{self.root}/_deliveries/{delivery_id}"
        if not files.exists(delivery_path):
            with swap.staging_folder(self.root) as staging:
                self._write(self._distribute(self._encode(df)), f"{staging}/rows")
                swap.mark_ready(f"{staging}/rows")
                trees.move_folder(self.spark, f"{staging}/rows", delivery_path)
        for name in files.list_folder_names(delivery_path, "batch="):
            batch_path = (
                swap.resolve_current_path(f"{self.root}/{name}")
                or f"{self.root}/{name}"
            )
            if any(files.walk(f"{delivery_path}/{name}")):
                swap.unmark_ready(batch_path)
                trees.move_files(self.spark, f"{delivery_path}/{name}", batch_path)

    def _encode(self, df: DataFrame) -> DataFrame:
        columns = {}
        for name in self.partition_columns:
            value = F.col(name).cast("string")
            columns |= {
                f"{name}_text": F.when(~value.rlike(_SAFE_VALUE_PATTERN), value),
                name: _partition_label(value),
            }
        return df.withColumns(columns)

    def _decode(self, encoded_df: DataFrame) -> DataFrame:
        encoded_columns = [
            name
            for name in self.partition_columns
            if f"{name}_text" in encoded_df.columns
        ]
        original_values = {
            name: F.coalesce(f"{name}_text", name) for name in encoded_columns
        }
        return encoded_df.withColumns(original_values).drop(
            *(f"{name}_text" for name in encoded_columns)
        )


def _partition_label(value: Column) -> Column:
    """Return ``value`` if it is safe in a partition path, or a placeholder otherwise."""
    fallback = F.when(value == "", _EMPTY_PARTITION_LABEL).otherwise(
        F.concat(F.lit("__"), F.sha1(value), F.lit("__"))
    )
    return F.when(value.rlike(_SAFE_VALUE_PATTERN), value).otherwise(fallback)


def _may_contain_country(file_path: str, country: str | None) -> bool:
    """Return whether a file may contain rows for ``country``, based on its partition path."""
    if country is None:
        labels = [NULL_PARTITION_LABEL]
    else:
        labels = [
            country,
            (
                f"__{sha1(country.encode()).hexdigest()}__"
                if country
                else _EMPTY_PARTITION_LABEL
            ),
        ]
    _, partition_prefix, suffix = file_path.rpartition("/country=")
    return not partition_prefix or unquote(suffix.partition("/")[0]) in labels

"""Storage for the gold layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltlake.model import DIMENSIONS
from maltlake.session import for_each_row
from maltlake.storage import files, swap
from maltlake.storage.batches import BatchTable, Days, BatchCounts, batch_folder_name
from maltlake.storage.parquet import empty_parquet_bytes

TABLE_FOLDER = "/total.parquet"


class GoldTable(BatchTable):
    """Aggregated counts stored as ``<root>/batch=YYYY-MM-DD/total.parquet``, in descending order.

    ``total.parquet`` is a folder. Rows are globally sorted across its part files in file name order, so a
    large table does not have to be written by a single task.
    """

    data_folder = TABLE_FOLDER

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = DIMENSIONS,
        measure: str = "count",
    ) -> None:
        super().__init__(
            spark,
            root,
            ", ".join(
                ["batch date", *(f"{key} string" for key in keys), f"{measure} long"]
            ),
        )
        self.keys = tuple(keys)
        self.measure = measure

    def publish(self, counts_df: DataFrame, batches: Days) -> BatchCounts:
        """Overwrite each batch, writing an empty table for batches with no rows.

        Returns the number of groups (``stored``) and the sum of the measure (``total``) per batch.
        """
        metrics = self.replace_and_tally(
            counts_df.select(self.schema.names), batches, {"total": F.col(self.measure)}
        )
        for day in (day for day, counts in metrics.items() if not counts["stored"]):
            _publish_file(self.root, self._empty_file(), day)
        return metrics

    def publish_empty_for(self, labels_df: DataFrame) -> None:
        """Publish an empty table for each batch label, writing from the executors.

        ``labels_df`` must have a single string column with no duplicates.
        """
        for_each_row(labels_df, partial(_publish_file, self.root, self._empty_file()))

    def totals(self, batches: Days) -> dict[date, int]:
        """Return the sum of the stored counts for each non-empty batch."""
        return dict(
            self.read(batches).groupBy("batch").agg(F.sum(self.measure)).collect()
        )

    def _distribute(self, encoded_df: DataFrame) -> DataFrame:
        return encoded_df.orderBy("batch", F.desc(self.measure), *self.keys)

    def _empty_file(self) -> bytes:
        return empty_parquet_bytes(
            StructType([field for field in self.schema if field.name != "batch"])
        )


def _publish_file(root: str, content: bytes, batch: date | str) -> None:
    with swap.staging_folder(root) as staging:
        files.write_bytes(f"{staging}/batch{TABLE_FOLDER}/part-00000.parquet", content)
        swap.mark_ready(f"{staging}/batch")
        swap.swap_in(f"{staging}/batch", f"{root}/{batch_folder_name(batch)}")

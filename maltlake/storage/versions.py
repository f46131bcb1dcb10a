"""Tables stored as numbered commits, each published with a single rename."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltlake.errors import LakeError
from maltlake.session import empty_table
from maltlake.storage import files, swap, trees
from maltlake.storage.parquet import create_checksum_reader, write_partitioned

_METADATA_FILE = "_note.json"


class CommitLog:
    """A log of immutable commits, stored as Parquet folders at ``<root>/<label>=<commit_id>``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        label: str = "version",
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.label = label

    def numbers(self) -> list[int]:
        """Return all commit IDs, oldest first."""
        return sorted(
            int(name.partition("=")[2])
            for name in files.list_folder_names(self.root, f"{self.label}=")
        )

    def path(self, commit_id: int) -> str:
        """Return the folder path of a commit."""
        return f"{self.root}/{self.label}={commit_id:08d}"

    def has(self, commit_id: int) -> bool:
        """Return whether the commit exists."""
        return files.exists(self.path(commit_id))

    def read(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the union of the given commits."""
        return self.read_numbered(commit_ids).drop(self.label)

    def read_numbered(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, including each row's commit ID in the column named by ``label``."""
        schema = StructType([*self.schema, *StructType.fromDDL(f"{self.label} long")])
        if not commit_ids:
            return empty_table(self.spark, schema)
        reader = create_checksum_reader(self.spark, schema).option(
            "basePath", self.root
        )
        return reader.parquet(*map(self.path, commit_ids)).select(schema.names)

    def latest_note(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if there is none."""
        commit_ids = self.numbers()
        return (
            json.loads(
                files.read_bytes(f"{self.path(commit_ids[-1])}/{_METADATA_FILE}")
            )
            if commit_ids
            else {}
        )

    def commit(
        self,
        commit_id: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: dict[str, Any] | None = None,
    ) -> None:
        """Write ``df`` as commit ``commit_id``, with ``note`` in a small JSON metadata file."""
        with swap.staging_folder(self.root) as staging:
            write_partitioned(
                df.select(self.schema.names), f"{staging}/rows", partition_by
            )
            files.write_bytes(
                f"{staging}/rows/{_METADATA_FILE}", json.dumps(note or {}).encode()
            )
            if self.has(commit_id):
                raise LakeError(
                    f"another job has already written {self.path(commit_id)}"
                )
            trees.move_folder(self.spark, f"{staging}/rows", self.path(commit_id))


class MergeRecord(NamedTuple):
    """A batch's row count and checksum at its last merge, and the resulting table version."""

    rows: int
    checksum: str
    version: int


# Maps each batch date to its (row count, checksum).
Fingerprints = Mapping[date, tuple[int, str]]


def compute_fingerprints(df: DataFrame, columns: Sequence[str]) -> Fingerprints:
    """Compute a fingerprint of ``columns`` for each batch in ``df``, independent of row order."""
    checksum = F.sum(
        F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(38)")
    ).cast("string")
    fingerprints_df = (
        df.filter(F.col("batch").isNotNull())
        .groupBy("batch")
        .agg(F.count("*"), checksum)
    )
    return {
        batch: (count, hash_sum)
        for batch, count, hash_sum in sorted(fingerprints_df.collect())
    }


class VersionedTable(CommitLog):
    """A versioned table built by merging batches incrementally.

    Each version records its batches' fingerprints, so a restart skips merged batches and detects changed ones.
    """

    def current(self) -> DataFrame:
        """Read the latest version."""
        return self.read(self.numbers()[-1:])

    def merges(self) -> dict[date, MergeRecord]:
        """Return the merge record for each batch in the latest version, in date order."""
        return {
            date.fromisoformat(batch): MergeRecord(*record)
            for batch, record in sorted(self.latest_note().items())
        }

    def unmerged(self, incoming: Fingerprints) -> list[date]:
        """Return the incoming batches that are new or have changed since their last merge, in date order."""
        existing = {
            batch: (record.rows, record.checksum)
            for batch, record in self.merges().items()
        }
        return sorted(
            batch
            for batch, fingerprint in incoming.items()
            if existing.get(batch) != fingerprint
        )

    def advance(
        self,
        df: DataFrame,
        merged: Fingerprints,
        partition_by: Sequence[str] = (),
        rewind: bool = False,
    ) -> None:
        """Commit ``df`` as the next version and add the ``merged`` batches to its merge records.

        With ``rewind``, keep existing records only for batches before the earliest one in ``merged``.
        """
        version = max(self.numbers(), default=0) + 1
        merge_records = {
            batch: record
            for batch, record in self.merges().items()
            if not rewind or batch < min(merged)
        }
        merge_records |= {
            batch: MergeRecord(*fingerprint, version)
            for batch, fingerprint in merged.items()
        }
        self.commit(
            version,
            df,
            partition_by,
            {str(batch): record for batch, record in merge_records.items()},
        )

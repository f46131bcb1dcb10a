"""Ordering and lookup of the batch dates in a table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.columns import as_column


def collect_distinct_dates(df: DataFrame, column: str = "batch") -> list[date]:
    """Collect the sorted, distinct dates in ``column``: at most one per calendar day, regardless of table size."""
    return sorted(
        day
        for (day,) in df.select(column)
        .filter(F.col(column).isNotNull())
        .distinct()
        .collect()
    )


class BatchCalendar:
    """Batches in date order. Previous and next lookups skip weeks that have no batch."""

    def __init__(self, batches: Iterable[date]) -> None:
        self.batches = sorted(set(batches))

    @classmethod
    def of(cls, df: DataFrame) -> BatchCalendar:
        """Build a calendar from the batch dates in ``df``."""
        return cls(collect_distinct_dates(df))

    def previous(self, batch: Column | str = "batch") -> Column:
        """Return the batch before ``batch``, or null for the first batch."""
        return _lookup_by_batch(
            {later: earlier for earlier, later in pairwise(self.batches)}, batch
        )

    def following(self, batch: Column | str = "batch") -> Column:
        """Return the batch after ``batch``, or null for the last batch."""
        return _lookup_by_batch(dict(pairwise(self.batches)), batch)


def _lookup_by_batch(mapping: dict[date, date], batch: Column | str) -> Column:
    if not mapping:
        return F.lit(None).cast("date")
    lookup_map = F.create_map(
        *(F.lit(day) for entry in mapping.items() for day in entry)
    )
    return F.try_element_at(lookup_map, as_column(batch))

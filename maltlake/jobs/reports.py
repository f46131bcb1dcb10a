"""Per-day status and metrics reported by jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum

from maltlake.errors import LakeError

log = logging.getLogger(__name__)


class Status(StrEnum):
    """The outcome of processing one day."""

    BUILT = "built"
    KEPT = "kept"
    EMPTY = "empty"
    HELD = "held"
    FAILED = "failed"


@dataclass
class DayReport:
    """Status and counters for one day. For a built silver batch, ``records = rejected + removed + stored``."""

    day: date
    status: Status = Status.BUILT
    reason: str | None = None
    files: int = 0
    records: int = 0
    unmatched: dict[str, int] = field(default_factory=dict)
    rejected: int = 0
    removed: int = 0
    stored: int = 0
    groups: int = 0

    def skip(self, reason: str) -> None:
        """Mark the day as empty: it has no data to process."""
        self.status, self.reason = Status.EMPTY, reason
        log.warning("%s is empty: %s", self.day, reason)

    def hold(self, reason: str) -> None:
        """Mark the day as held: its data is intact but is not published downstream."""
        self.status, self.reason = Status.HELD, reason
        log.warning("%s is held back: %s", self.day, reason)

    def fail(self, reason: str) -> None:
        """Mark the day as failed. Processing continues for other days."""
        self.status, self.reason = Status.FAILED, reason
        log.error("%s failed: %s", self.day, reason)


def get_days_with_status(reports: Iterable[DayReport], *statuses: Status) -> list[date]:
    """Return the days whose status is one of ``statuses``."""
    return [report.day for report in reports if report.status in statuses]


def raise_for_failures(reports: Iterable[DayReport]) -> None:
    """Raise ``LakeError`` if any day failed, for callers such as schedulers that rely on exceptions."""
    failures = [
        f"{report.day}: {report.reason}"
        for report in reports
        if report.status is Status.FAILED
    ]
    if failures:
        raise LakeError("; ".join(failures))

from datetime import UTC, datetime

from maltlake.functions.dates import run_day
from tests.support import RUN_CONTEXT_SCHEMA, table

START = datetime(2026, 4, 1, 23, 30, tzinfo=UTC)
EARLY = datetime(2026, 3, 1, 1, 0, tzinfo=UTC)

CASES = [
    ({}, "2026-04-01", "started_at"),
    ({"tz": "Asia/Kolkata"}, "2026-04-02", "started_at"),
    (
        {"logical_date": EARLY, "execution_date": START, "tz": ""},
        "2026-03-01",
        "logical_date",
    ),
    (
        {"data_interval_start": EARLY, "tz": "America/Sao_Paulo"},
        "2026-02-28",
        "data_interval_start",
    ),
    (
        {"execution_date": EARLY, "ds": "2026-01-01", "tz": "Nowhere/Else"},
        None,
        "execution_date",
    ),
    ({"logical_date": EARLY, "tz": "PST"}, None, "logical_date"),
    ({"logical_date": START, "tz": "Japan"}, "2026-04-02", "logical_date"),
    ({"ds": "2026-13-45", "tz": "Nowhere/Else"}, "2026-13-45", "ds"),
    ({"ts": "2026-03-01T23:00:00-03:00"}, "2026-03-01", "ts"),
    ({"ts": "2026-03-01T23:00:00-03:00", "tz": "UTC"}, "2026-03-02", "ts"),
    ({"ts": "2026-03-01 23:59:59.9999999999", "tz": "UTC"}, "2026-03-01", "ts"),
    ({"ts": "2026-03-01T23:00:00Z", "tz": "Europe/Berlin"}, "2026-03-02", "ts"),
    ({"ts": "2026-02-30T10:00:00", "ds": "2026-01-01"}, "2026-04-01", "started_at"),
    ({"ts": "2026-03-01T24:00:00"}, "2026-04-01", "started_at"),
    ({"ts": "", "ds": "2026-01-01"}, "2026-04-01", "started_at"),
]


def test_run_day_uses_highest_precedence_source(spark):
    contexts_df = table(
        spark,
        RUN_CONTEXT_SCHEMA,
        [{"started_at": START} | context for context, _, _ in CASES],
    )
    results = [result for (result,) in contexts_df.select(run_day("tz")).collect()]
    assert results == [(day, source) for _, day, source in CASES]

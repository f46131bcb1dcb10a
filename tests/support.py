"""Test data builders and helpers for comparing results. All names and contact details are fictional."""

import json
import math
import sys
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from maltlake.model import COORDINATE_FIELDS, RECORD_FIELDS
from maltlake.plans.catalog import discover_plans
from maltlake.session import create_small_dataframe
from maltlake.storage import files
from maltlake.storage.raw import day_folder

DAY_1, DAY_2, DAY_3, DAY_4 = (
    date(2026, 1, 4) + timedelta(weeks=week) for week in range(4)
)
NOON = datetime(2026, 1, 4, 12, tzinfo=UTC)

RECORDS_SCHEMA = "record_id long, batch date, page int, " + ", ".join(
    f"{field} string" for field in RECORD_FIELDS
)
SILVER_FACT_SCHEMA = "batch date, part string, " + ", ".join(
    f"{field} {'double' if field in COORDINATE_FIELDS else 'string'}"
    for field in RECORD_FIELDS
)
RUNS_SCHEMA = "run_id long, run_date date, per_page int, meta_body string"
RESPONSES_SCHEMA = "run_id long, attempt int, page int, requested_at timestamp, elapsed_ms int, status int, error string, body string"
RUN_CONTEXT_SCHEMA = (
    "logical_date timestamp, data_interval_start timestamp, execution_date timestamp, "
    "ts string, ds string, tz string, started_at timestamp"
)
MAPPING_UPDATE_SCHEMA = "update_id long, submitted_at timestamp, dimension string, original string, normalized string"


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


def inject_crash_at_rename(monkeypatch, rename_index, below=""):
    """Raise SimulatedCrash instead of the nth rename (zero-based) whose target path contains ``below``."""
    original_move = files.move
    call_counter = iter(range(sys.maxsize))

    def move_or_crash(source, target):
        if below in target and next(call_counter) == rename_index:
            raise SimulatedCrash
        original_move(source, target)

    monkeypatch.setattr(files, "move", move_or_crash)


def entry(name, **fields):
    """Build a brewery record as returned by the API."""
    defaults = {
        "country": "Brasil",
        "state": "São Paulo",
        "city": "Campinas",
        "brewery_type": "Micro",
    }
    return {"name": name} | defaults | fields


def make_fact_row(name, batch=DAY_1, **fields):
    """Build a row for the silver fact table."""
    defaults = {
        "country": "brasil",
        "state": "sao_paulo",
        "city": "campinas",
        "brewery_type": "micro",
    }
    return {"batch": batch, "part": "0", "name": name} | defaults | fields


def make_response_row(run_id, attempt, page, body="[]", status=200, **fields):
    """Build a row for the API response log."""
    request = {
        "run_id": run_id,
        "attempt": attempt,
        "page": page,
        "requested_at": NOON,
        "elapsed_ms": 10,
    }
    return request | {"status": status, "body": body} | fields


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark,
        [
            tuple(map(row.get, columns)) if isinstance(row, dict) else row
            for row in rows
        ],
        schema,
    )


def records(spark, entries):
    """Create a DataFrame of raw records, assigning record IDs in input order."""
    return table(
        spark,
        RECORDS_SCHEMA,
        [
            {"record_id": i, "batch": DAY_1, "page": 1} | row
            for i, row in enumerate(entries)
        ],
    )


def evaluate_column_function(spark, texts, column_fn):
    """Apply a column function to each of ``texts`` and return the results as a list."""
    df = table(spark, "text string", [(text,) for text in texts])
    return (
        df.select(column_fn(df["text"]).alias("value")).toArrow()["value"].to_pylist()
    )


def to_multiset(data, *columns):
    """Return DataFrame or Arrow table rows as a multiset, rounding floats to nine significant digits."""
    if hasattr(data, "toArrow"):
        data = (data.select(*columns) if columns else data).toArrow()
    return Counter(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in data.columns),
            strict=True,
        )
    )


def run_reference_sql(name, tables_dir):
    """Run the reference SQL for plan ``name`` against the tables in ``tables_dir``."""
    return run_duckdb_query(
        getattr(
            import_module(f"{discover_plans()[name].__module__}_sql"), name.upper()
        ),
        tables_dir,
    )


def run_duckdb_query(query, tables_dir):
    with duckdb.connect() as connection:
        for path in tables_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def local(uri):
    return Path(uri.removeprefix("file://"))


def read_files(uri):
    """Return the contents of every file under a directory, keyed by relative path."""
    root = local(uri)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def land(lake, day, *pages, first_page=1):
    """Write pages to the raw layer, serializing lists as JSON and leaving strings unchanged."""
    day_dir = local(lake.raw) / day_folder(day)
    day_dir.mkdir(parents=True, exist_ok=True)
    for page_number, page in enumerate(pages, first_page):
        text = page if isinstance(page, str) else json.dumps(page, ensure_ascii=False)
        (day_dir / f"breweries_page_{page_number:03d}.json").write_text(
            text, encoding="utf-8"
        )
    return day_dir


def get_physical_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    return value

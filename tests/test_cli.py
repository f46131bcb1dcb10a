import json

import pytest

from maltlake import cli
from tests.support import DAY_1, DAY_2, entry, land


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON reports."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_weekly_pipeline_runs_end_to_end(run, lake, tmp_path):
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / "meta").write_text('{"total": 2}')
    (tmp_path / "site?page=1&per_page=200").write_text(
        json.dumps([entry("A"), entry("B")])
    )
    exit_code, [report] = run(
        "weekly", lake.root, "--url", (tmp_path / "site").as_uri(), "--day", DAY_1
    )
    assert (exit_code, report["status"], report["stored"], report["groups"]) == (
        0,
        "built",
        2,
        1,
    )
    assert lake.gold.batches() == [DAY_1]


def test_extract_fails_when_endpoint_is_unavailable(run, lake, tmp_path):
    exit_code, [report] = run(
        "extract",
        lake.root,
        "--url",
        (tmp_path / "absent").as_uri(),
        "--retry-delay",
        0,
    )
    assert (exit_code, report["reason"]) == (1, "stage plan ended with no_meta")


def test_run_continues_after_failed_day_and_exits_with_code_one(run, lake):
    land(lake, DAY_1, "<html>")
    land(lake, DAY_2, [entry("A")])
    exit_code, reports = run("run", lake.root, "--day", DAY_1, DAY_2)
    assert (exit_code, [report["status"] for report in reports]) == (
        1,
        ["failed", "built"],
    )


def test_stages_can_run_individually(run, lake):
    land(lake, DAY_1, [entry("A"), entry("A", rating=5)])
    for stage in (
        ["dimensions"],
        ["fact", "--extra-fields", "rating"],
        ["deduplicate"],
        ["compact"],
        ["gold"],
    ):
        assert run(stage[0], lake.root, "--day", DAY_1, *stage[1:])[0] == 0
    assert lake.fact.read().select("rating").collect() == [("5",)]
    assert lake.gold.totals(DAY_1) == {DAY_1: 1}
    exit_code, [report] = run("backfill", lake.root)
    assert (exit_code, report["status"]) == (0, "kept")


def test_query_writes_parquet_output(run, spark, data_dir, tmp_path):
    assert run(
        "query",
        "country_write_summary",
        data_dir / "sf0.001",
        "--output",
        tmp_path / "out",
    ) == (0, [])
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "batch",
        "country",
        "row_count",
        "states",
    ]

"""Command-line interface with one subcommand per job, so that any scheduler can run them."""

from __future__ import annotations

import dataclasses
import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from maltlake.errors import LakeError
from maltlake.jobs.chain import run_days, run_from_endpoint
from maltlake.jobs.dimensions import refresh_dimensions
from maltlake.jobs.extract import Extraction, extract
from maltlake.jobs.gold import build_gold
from maltlake.jobs.maintenance import compact_batches, deduplicate_batches
from maltlake.jobs.release import release_batches
from maltlake.jobs.reports import DayReport, raise_for_failures
from maltlake.jobs.restore import fact_layer, mapping_layer, raw_layer, restore_lake
from maltlake.jobs.silver import FactOptions, backfill, build_fact, build_silver
from maltlake.jobs.warehouse import Warehouse
from maltlake.operators.pages import FILES_PER_GROUP
from maltlake.plans.catalog import discover_plans
from maltlake.session import build_session, create_small_dataframe
from maltlake.sources.endpoints import PER_PAGE, RETRY_DELAY_SECONDS, HttpEndpoint
from maltlake.storage.lake import DataLake
from maltlake.streaming.silver import PageIngestion

_LAYERS = {"raw": raw_layer, "mappings": mapping_layer, "fact": fact_layer}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print one JSON report line per day. Return 1 if any day failed or the input was invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("maltlake").setLevel(logging.INFO)
    try:
        reports = args.action(build_session(args.master), args)
        for report in reports:
            print(json.dumps(dataclasses.asdict(report), default=str))
        raise_for_failures(reports)
    except LakeError as error:
        print(f"maltlake: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_extract(spark: SparkSession, args: Namespace) -> list[DayReport]:
    day = _get_single_run_date(args)
    extraction = extract(
        _create_run_df(spark, day),
        _build_endpoint(args),
        DataLake(spark, args.lake).raw,
        folder_per_run=False,
    )
    return [_build_extraction_report(day, extraction)]


def _cmd_dimensions(spark: SparkSession, args: Namespace) -> list[DayReport]:
    reports, _ = refresh_dimensions(spark, _get_run_dates(args), args.lake)
    return reports


def _cmd_fact(spark: SparkSession, args: Namespace) -> list[DayReport]:
    return build_fact(spark, _get_run_dates(args), args.lake, _build_fact_options(args))


def _cmd_deduplicate(spark: SparkSession, args: Namespace) -> list[DayReport]:
    return deduplicate_batches(
        spark, _get_run_dates(args), DataLake(spark, args.lake).fact.root
    )


def _cmd_silver(spark: SparkSession, args: Namespace) -> list[DayReport]:
    return build_silver(
        spark, _get_run_dates(args), args.lake, _build_fact_options(args)
    )


def _cmd_gold(spark: SparkSession, args: Namespace) -> list[DayReport]:
    lake = DataLake(spark, args.lake)
    return build_gold(spark, _get_run_dates(args), lake.fact.root, lake.gold.root)


def _cmd_release(spark: SparkSession, args: Namespace) -> list[DayReport]:
    return release_batches(spark, args.lake)


def _cmd_warehouse(spark: SparkSession, args: Namespace) -> list[DayReport]:
    lake = DataLake(spark, args.lake)
    warehouse = Warehouse(spark, f"{lake.root}/warehouse", args.database)
    loaded_batches = warehouse.load(
        lake.fact.read(filter(lake.fact.is_ready, lake.fact.batches()))
    )
    return [
        DayReport(day, stored=row_count)
        for day, row_count in warehouse.fact.row_counts(loaded_batches).items()
    ]


def _cmd_run(spark: SparkSession, args: Namespace) -> list[DayReport]:
    return run_days(spark, _get_run_dates(args), args.lake, _build_fact_options(args))


def _cmd_weekly(spark: SparkSession, args: Namespace) -> list[DayReport]:
    day = _get_single_run_date(args)
    extraction, reports = run_from_endpoint(
        _create_run_df(spark, day),
        _build_endpoint(args),
        args.lake,
        folder_per_run=False,
        options=_build_fact_options(args),
    )
    return reports or [_build_extraction_report(day, extraction)]


def _cmd_backfill(spark: SparkSession, args: Namespace) -> list[DayReport]:
    return backfill(spark, args.lake, _build_fact_options(args))


def _compact(spark: SparkSession, args: Namespace) -> list[DayReport]:
    return compact_batches(
        spark, _get_run_dates(args), DataLake(spark, args.lake).fact.root
    )


def _cmd_ingest(spark: SparkSession, args: Namespace) -> list[DayReport]:
    lake = DataLake(spark, args.lake)
    PageIngestion(lake).catch_up()
    return [
        DayReport(day, stored=row_count)
        for day, row_count in lake.fact.row_counts(lake.fact.batches()).items()
    ]


def _cmd_restore(spark: SparkSession, args: Namespace) -> list[DayReport]:
    restore_lake(
        spark,
        args.tables,
        *(_LAYERS[name] for name in set(args.layers)),
        folder=args.lake,
    )
    return []


def _cmd_query(spark: SparkSession, args: Namespace) -> list[DayReport]:
    result_df = discover_plans()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return []


def _get_run_dates(args: Namespace) -> list[date]:
    return args.day or [datetime.now(args.timezone).date()]


def _get_single_run_date(args: Namespace) -> date:
    day, *extra_days = _get_run_dates(args)
    if extra_days:
        raise LakeError("an extraction is filed under one day")
    return day


def _create_run_df(spark: SparkSession, day: date) -> DataFrame:
    return create_small_dataframe(
        spark, [(int(f"{day:%Y%m%d}"), day)], "run_id long, run_date date"
    )


def _build_endpoint(args: Namespace) -> HttpEndpoint:
    return HttpEndpoint.at(
        args.url, per_page=args.per_page, retry_delay=args.retry_delay
    )


def _build_fact_options(args: Namespace) -> FactOptions:
    return FactOptions(args.files_per_group, args.extra_fields, args.keep_undeclared)


def _build_extraction_report(day: date, extraction: Extraction) -> DayReport:
    report = DayReport(day, files=extraction.landed.count())
    if failure := extraction.failures.first():
        page_suffix = f" at page {failure['page']}" if failure["page"] else ""
        report.fail(
            f"stage {failure['stage']} ended with {failure['reason']}{page_suffix}"
        )
    return report


def _parse_time_zone(name: str) -> ZoneInfo:
    try:
        return ZoneInfo(name)
    except KeyError:
        raise ArgumentTypeError(f"{name!r} is no IANA time zone") from None


def _build_parser() -> ArgumentParser:
    lake, days, fact, endpoint, tables, layers, query, catalog = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    lake.add_argument("lake", help="the lake's folder")
    days.add_argument(
        "--day", type=date.fromisoformat, nargs="+", help="YYYY-MM-DD; by default today"
    )
    days.add_argument(
        "--timezone",
        type=_parse_time_zone,
        default="UTC",
        help="the zone that decides what today is",
    )
    fact.add_argument(
        "--files-per-group",
        type=int,
        default=FILES_PER_GROUP,
        help="files that share a part label",
    )
    fact.add_argument(
        "--extra-fields",
        nargs="+",
        default=(),
        help="further keys to carry into the fact",
    )
    fact.add_argument(
        "--keep-undeclared",
        action="store_true",
        help="carry every key found into the fact",
    )
    catalog.add_argument(
        "--database", default="breweries", help="the catalog's name for the warehouse"
    )
    endpoint.add_argument(
        "--url", required=True, help="serves the pages, and their total at <url>/meta"
    )
    endpoint.add_argument("--per-page", type=int, default=PER_PAGE)
    endpoint.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="in seconds"
    )
    tables.add_argument("tables", help="the folder with one <table>.parquet per table")
    layers.add_argument("--layers", nargs="+", choices=_LAYERS, default=list(_LAYERS))
    query.add_argument(
        "name",
        choices=sorted(discover_plans()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )

    parser = ArgumentParser(
        prog="maltlake", description="Run the jobs of a brewery directory's data lake."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, action, parents, summary in (
        ("weekly", _cmd_weekly, [lake, days, endpoint, fact], "extract, then run"),
        ("extract", _cmd_extract, [lake, days, endpoint], "land a day's pages"),
        ("run", _cmd_run, [lake, days, fact], "silver, then gold"),
        (
            "silver",
            _cmd_silver,
            [lake, days, fact],
            "dimensions, fact and deduplicate in one pass",
        ),
        (
            "dimensions",
            _cmd_dimensions,
            [lake, days],
            "upsert the spellings of raw days into the mappings",
        ),
        (
            "fact",
            _cmd_fact,
            [lake, days, fact],
            "build the fact through the mappings as they are, keeping duplicates",
        ),
        (
            "deduplicate",
            _cmd_deduplicate,
            [lake, days],
            "keep the most complete row of each brewery in stored batches",
        ),
        ("gold", _cmd_gold, [lake, days], "publish the counts of stored batches"),
        (
            "release",
            _cmd_release,
            [lake],
            "publish gold for every ready batch that was not cut short",
        ),
        (
            "warehouse",
            _cmd_warehouse,
            [lake, catalog],
            "load the ready batches that are new into the star schema",
        ),
        (
            "backfill",
            _cmd_backfill,
            [lake, fact],
            "build silver for every raw day without a finished batch",
        ),
        ("compact", _compact, [lake, days], "merge the small files of stored batches"),
        (
            "ingest",
            _cmd_ingest,
            [lake],
            "stream the page files that are new into the fact",
        ),
        (
            "restore",
            _cmd_restore,
            [lake, tables, layers],
            "fill layers of the lake from exported tables",
        ),
        (
            "query",
            _cmd_query,
            [query, tables],
            "run a named job or report on exported tables",
        ),
    ):
        subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        ).set_defaults(action=action)
    return parser

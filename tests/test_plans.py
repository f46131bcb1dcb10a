"""Test all plans on empty tables, and plans without reference SQL on sample tables with edge-case rows added."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from maltlake.errors import LakeError
from maltlake.plans.catalog import discover_plans
from tests.odd_rows import EDGE_CASE_ROWS

PLANS = discover_plans()

# Approximate and ML plans have no single correct result; their accuracy is tested in other modules.
PLANS_WITHOUT_SQL = {
    "approx_distinct_breweries",
    "cluster_place_spellings",
    "learn_duplicate_matcher",
    "predict_brewery_type",
}


@pytest.fixture(scope="module")
def odd_tables(data_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        sample_table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(rows, sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            tables_dir / f"{name}.parquet",
        )
    return tables_dir


@pytest.fixture(scope="module")
def empty_tables(data_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in EDGE_CASE_ROWS:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{name}.parquet")
    return tables_dir


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_tables):
    return plan_futures(request, spark, odd_tables)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_tables):
    return plan_futures(request, spark, empty_tables)


def plan_futures(request, spark, tables_dir):
    """Run the plans for the selected tests concurrently to save time, and return completed futures by plan name."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_plan(name):
        return PLANS[name](spark, str(tables_dir)).toArrow()

    with ThreadPoolExecutor(3) as pool:
        return {
            name: pool.submit(run_plan, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.mark.parametrize("name", sorted(PLANS_WITHOUT_SQL))
def test_plan_without_sql_handles_edge_case_rows(odd_results, name):
    assert odd_results[name].result().num_rows > 0


@pytest.mark.parametrize("name", PLANS)
def test_plan_on_empty_tables(empty_results, name):
    if name in ("conform_records", "custom_normalizer_mapping", "upsert_mappings"):
        with pytest.raises(LakeError, match="is empty"):
            empty_results[name].result()
    else:
        assert empty_results[name].result().num_rows == 0

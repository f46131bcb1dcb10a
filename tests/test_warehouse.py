import pytest

from maltlake.errors import LakeError
from maltlake.jobs.warehouse import Warehouse
from tests.support import (
    DAY_1,
    DAY_2,
    SILVER_FACT_SCHEMA,
    SimulatedCrash,
    to_multiset,
    make_fact_row,
    read_files,
    inject_crash_at_rename,
    table,
)


def test_load_is_idempotent_and_surrogate_keys_are_stable_after_crash(
    spark, tmp_path, monkeypatch
):
    day_1_rows = [
        make_fact_row("A", city="z"),
        make_fact_row("A", city="z"),
        make_fact_row(None, city=None),
    ]
    day_2_rows = [
        make_fact_row("A", DAY_2, city="z"),
        make_fact_row("B", DAY_2, city="", brewery_type=None),
    ]
    silver_df = table(spark, SILVER_FACT_SCHEMA, day_1_rows + day_2_rows)
    warehouse = Warehouse(spark, tmp_path, "star")
    warehouse.load(silver_df, DAY_1)
    day_1_files = read_files(warehouse.fact.path(DAY_1))

    inject_crash_at_rename(monkeypatch, 0, below="fact_brewery")
    with pytest.raises(SimulatedCrash):
        warehouse.load(silver_df)
    assert warehouse.load(silver_df) == [DAY_2]
    assert warehouse.load(silver_df) == []
    warehouse.load(silver_df, DAY_2)

    assert read_files(warehouse.fact.path(DAY_1)) == day_1_files
    locations_df = spark.sql("SELECT location_key, city, since FROM star.dim_location")
    assert to_multiset(locations_df) == {
        (1, None, DAY_1): 1,
        (2, "z", DAY_1): 1,
        (3, "", DAY_2): 1,
    }
    fact_df = spark.sql(
        "SELECT batch, name, location_key, type_key FROM star.fact_brewery"
    )
    assert to_multiset(fact_df) == {
        (DAY_1, "A", 2, 1): 1,
        (DAY_1, None, 1, 1): 1,
        (DAY_2, "A", 2, 1): 1,
        (DAY_2, "B", 3, 2): 1,
    }


def test_load_fails_on_duplicate_dimension_key(spark, tmp_path):
    silver_df = table(spark, SILVER_FACT_SCHEMA, [make_fact_row("A")])
    warehouse = Warehouse(spark, tmp_path)
    warehouse.types.admit(silver_df)
    warehouse.types.table.commit(2, warehouse.types.read())
    with pytest.raises(LakeError, match="type_key 1 matches 2 rows"):
        warehouse.load(silver_df)
    assert warehouse.fact.batches() == []

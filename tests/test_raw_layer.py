import json

import pytest

from maltlake.jobs.extra_columns import unpivot_extra_columns, write_with_extra_columns
from maltlake.operators.pages import decode_pages, detect_schema_drift
from maltlake.operators.undeclared import key_to_column_name, column_name_to_key
from tests.support import DAY_1, to_multiset, get_physical_plan, table

RAW_FILE_SCHEMA = "run_date date, file_name string, content string"


def test_wide_record_gets_one_column_per_key(spark, tmp_path):
    page = json.dumps([{f"k{i}": i for i in range(520)}])
    wide_df = write_with_extra_columns(
        table(spark, RAW_FILE_SCHEMA, [(DAY_1, "0.json", page)]), tmp_path / "wide"
    )
    assert {f"k{i}" for i in range(520)} < set(
        spark.read.parquet(str(tmp_path / "wide")).columns
    )
    assert to_multiset(unpivot_extra_columns(wide_df), "field", "value") == {
        (f"k{i}", str(i)): 1 for i in range(520)
    }


def test_key_to_column_name_is_collision_free_and_reversible():
    keys = [
        "rating",
        "Rating",
        "_rating",
        "key__rating",
        "",
        "key_",
        "batch",
        "a.b",
        "a_46_b",
        "é",
        "É",
        "openedAt",
    ]
    assert len({key_to_column_name(key).lower() for key in keys}) == len(keys)
    assert [column_name_to_key(key_to_column_name(key)) for key in keys] == keys
    assert (key_to_column_name("rating"), key_to_column_name("openedAt")) == (
        "rating",
        "key_opened_at",
    )


def test_drift_detection_and_page_decoding_use_no_python_udfs(spark, capsys):
    raw_files_df = table(spark, RAW_FILE_SCHEMA, [(DAY_1, "0.json", '[{"a": 1}]')])
    for df in (
        detect_schema_drift(raw_files_df),
        decode_pages(raw_files_df, keep_undeclared=True),
    ):
        assert "Python" not in get_physical_plan(df, capsys)


def test_preserves_extra_keys_with_special_or_conflicting_names(spark, tmp_path):
    pages = [
        [{"name": "A", "Name": "B", "a.b": 1, "a b": [], "position": False}],
        [{"a.b": "x", "none": None}],
    ]
    raw_files_df = table(
        spark,
        RAW_FILE_SCHEMA,
        [(DAY_1, f"{n}.json", json.dumps(page)) for n, page in enumerate(pages)],
    )
    wide_df = write_with_extra_columns(raw_files_df, tmp_path / "wide")
    assert to_multiset(wide_df, "name") == {("A",): 1, (None,): 1}
    assert sum("key" in field.metadata for field in wide_df.schema) == 5
    assert sorted(
        to_multiset(
            unpivot_extra_columns(wide_df), "file_name", "field", "value"
        ).elements()
    ) == [
        ("0.json", "Name", "B"),
        ("0.json", "a b", "[]"),
        ("0.json", "a.b", "1"),
        ("0.json", "position", "false"),
        ("1.json", "a.b", "x"),
    ]

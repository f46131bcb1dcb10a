import math

import pytest

from maltlake.errors import LakeError
from maltlake.functions.numbers import lenient_double
from maltlake.operators.conform import conform
from tests.support import evaluate_column_function, table


def test_lenient_double_parses_numeric_strings(spark):
    cases = {
        " 1.5\t": 1.5,
        "+12.": 12,
        ".5": 0.5,
        "1E3": 1000,
        "1e999": math.inf,
        " -INF ": -math.inf,
    }
    assert evaluate_column_function(spark, [*cases, "+Infinity\n"], lenient_double) == [
        *cases.values(),
        math.inf,
    ]


def test_lenient_double_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "1d",
        "1.0f",
        "1,5",
        "0x1F",
        "1e",
        "1_0",
        "١",
        " 1",
        "ınf",
    ]
    assert evaluate_column_function(spark, invalid_inputs, lenient_double) == [
        None
    ] * len(invalid_inputs)


def test_conform_casts_only_existing_columns(spark):
    df = table(
        spark,
        "id long, latitude string, longitude float, rating int",
        [(1, "x", math.nan, 5)],
    )
    conformed_df = conform(df)
    assert conformed_df.dtypes == [
        ("id", "string"),
        ("latitude", "double"),
        ("longitude", "double"),
        ("rating", "int"),
    ]
    assert conformed_df.collect() == [("1", None, None, 5)]


def test_conform_rejects_empty_input(spark):
    for df in (None, table(spark, "id string", [])):
        with pytest.raises(LakeError, match="is empty"):
            conform(df)

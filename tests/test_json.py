"""Compare the JSON decoders with Python's json module on valid and fuzzed pages."""

import json
import random

import pytest

from maltlake.functions import json_text
from tests.support import evaluate_column_function

INVALID_JSON = object()

EDGE_CASES = [
    *(
        "",
        " ",
        "null",
        "1",
        "-0",
        "01",
        "1.",
        "tru",
        "NaN",
        "[Infinity]",
        '"text"',
        "'text'",
        "<html>",
    ),
    *(
        "[]",
        " [ ] \n",
        "[],[]",
        "[]]",
        "[] x",
        "[{}],",
        "[{},]",
        "[{}, null]",
        "[[]]",
        "[1]",
        '[""]',
        '["{}"]',
    ),
    *(
        "{}",
        '{"a": 1}',
        '[{"a": 1,}]',
        "[{a: 1}]",
        '[{"a": "\t"}]',
        '[{"a": "\\x"}]',
        "﻿[]",
        "[]\x00",
    ),
    '[{"a": 1, "a": 2.50}]',
    '[{"a": "say \\"x\\": 1.50", "b": "ends in a backslash\\\\"}]',
    '[]],"other":[[]',
]


def generate_fuzzed_pages():
    rng = random.Random(5)
    page = '[{"a": "x\\"y\\u00e9", "b": -1.50e3, "c": [1, {"d": null}]}, {"a": 10, "b": true}]'
    for _ in range(3000):
        offset = rng.randrange(len(page))
        yield page[:offset] + rng.choice(['"', *"[]{},:\\ 0.e-x", ""]) + page[
            offset + rng.choice((0, 1, 1, 5)) :
        ]


JSON_INPUTS = [*EDGE_CASES, *generate_fuzzed_pages()]


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=int, parse_int=str, parse_float=str)
    except ValueError:
        return INVALID_JSON


def parse_object_array(text):
    value = parse_strict_json(text)
    return (
        value
        if isinstance(value, list)
        and all(isinstance(element, dict) for element in value)
        else None
    )


def find_mismatches(actual, reference_fn):
    return {
        text: value
        for text, value in zip(JSON_INPUTS, actual, strict=True)
        if value != reference_fn(text)
    }


def test_is_json_matches_reference_parser(spark):
    assert (
        find_mismatches(
            evaluate_column_function(spark, JSON_INPUTS, json_text.is_json),
            lambda text: parse_strict_json(text) is not INVALID_JSON,
        )
        == {}
    )
    assert evaluate_column_function(spark, [None], json_text.is_json) == [False]


@pytest.mark.parametrize(
    "decode",
    [
        json_text.count_objects,
        json_text.parse_objects,
        lambda text: json_text.parse_records(text, ["a", "b"]),
        json_text.member_types,
    ],
)
def test_decoders_accept_only_arrays_of_objects(spark, decode):
    actual = evaluate_column_function(
        spark, JSON_INPUTS, lambda text: decode(text).isNotNull()
    )
    assert (
        find_mismatches(actual, lambda text: parse_object_array(text) is not None) == {}
    )


def test_strings_and_number_literals_are_preserved(spark):
    pages = evaluate_column_function(
        spark, JSON_INPUTS, lambda text: json_text.parse_records(text, ["a", "b"])
    )
    for text, page in zip(JSON_INPUTS, pages, strict=True):
        for expected, actual in zip(
            parse_object_array(text) or [], page or [], strict=True
        ):
            scalar_keys = [
                key for key in actual if isinstance(expected.get(key), str | None)
            ]
            assert [actual[key] for key in scalar_keys] == [
                expected.get(key) for key in scalar_keys
            ], text


def test_parse_objects_preserves_all_fields(spark):
    page = '[{"id": true, "n": 1, "n": 1.50, "deep": {"k": [1e2, "é \\" x", null]}, "half": "\\ud83c \\ud83c\\udf7a"}]'
    [[fields]] = evaluate_column_function(spark, [page], json_text.parse_objects)
    assert fields == [
        ("id", "true"),
        ("n", "1.50"),
        ("deep", '{"k":[1e2,"é \\" x",null]}'),
        ("half", "? 🍺"),
    ]


def test_nested_values_and_numbers_are_preserved_for_any_key(spark):
    values = {
        "street": '{"no":1.50}',
        "phone": "[1.50]",
        "geo": '{"lat":1.5,"s":"]}\\\\"}',
        "abv%": "1.50",
        "a ": "-0",
    }
    pages = [
        f'[{{}}, {{"{key}" : {value.replace(":", " : ")}, "text": ": 1.5"}} ] '
        for key, value in values.items()
    ]
    actual = evaluate_column_function(
        spark, pages, lambda text: json_text.parse_records(text, [*values, "text"])
    )
    assert {
        key: page[1][key] for key, page in zip(values, actual, strict=True)
    } == values
    assert {page[1]["text"] for page in actual} == {": 1.5"}


def test_nested_values_are_preserved_for_plain_and_escaped_keys(spark):
    pages = [
        '[{"phone" : [1.50]}]',
        '[{"ph\\u006fne": [1.50]}]',
        '[{"tags": [{"n": 1.50}], "phone": 1.50}]',
    ]
    actual = evaluate_column_function(
        spark, pages, lambda text: json_text.parse_records(text, ["name", "phone"])
    )
    assert [record["phone"] for [record] in actual] == ["[1.50]", "[1.50]", "1.50"]


@pytest.mark.parametrize("depth", [1_100, 20_000])
def test_decoders_handle_deeply_nested_json(spark, depth):
    nested = "[" * depth + "1.50" + "]" * depth
    pages = [f'[{{"a": {nested}}}]', f'[{{"a": {nested[1:]}}}]']
    assert evaluate_column_function(spark, [*pages, nested], json_text.is_json) == [
        True,
        False,
        True,
    ]
    assert evaluate_column_function(spark, pages, json_text.count_objects) == [1, None]
    assert evaluate_column_function(
        spark, pages, lambda text: json_text.parse_records(text, ["a"])
    ) == [[{"a": nested}], None]
    assert evaluate_column_function(spark, pages, json_text.member_types) == [
        [[("a", "array")]],
        None,
    ]


def test_member_types_uses_last_value_of_each_key(spark):
    page = '[{"a": 1, "a": "1"}, {"a": "[]", "b": null, "c": [{}], "d": {"x": 1, "x": 2}, "e": false, "f": 1e999}]'
    [objects] = evaluate_column_function(spark, [page], json_text.member_types)
    assert list(map(dict, objects)) == [
        {"a": "string"},
        {
            "a": "string",
            "b": "null",
            "c": "array",
            "d": "object",
            "e": "boolean",
            "f": "number",
        },
    ]


def test_extract_integer_field(spark):
    cases = {
        "7": 7,
        "-7": -7,
        '"7"': None,
        "7.0": None,
        "7e0": None,
        "true": None,
        "null": None,
        "9" * 19: None,
    }
    documents = [f'{{"other": {{"total": 1}}, "total": {value}}}' for value in cases]
    assert evaluate_column_function(
        spark, documents, lambda text: json_text.extract_integer_field(text, "total")
    ) == list(cases.values())

"""Strict JSON parsing that preserves the source text of values.

``from_json`` alone is too permissive for raw data: it ignores trailing content after the first value,
accepts an object as a single-element array, skips malformed fields, and reformats ``1.50`` as ``1.5``.
These expressions handle those cases in the JVM, while still parsing a typical page only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from maltlake.functions.columns import as_column

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
    "columnNameOfCorruptRecord": "broken",
}

# Matches numeric field values that the parser would reformat: those with a fraction or exponent, and -0.
# A quote directly after a word character always closes a string, so string contents never match.
_REFORMATTED_NUMBER_PATTERN = r'"(?<=\w")\s*+:\s*+(-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)'

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_CONTENT_PATTERN}"'

# A schema that discards all data fields. The parser can skip values of any depth, but cannot serialize very deep ones.
_SENTINEL_SCHEMA = StructType([StructField("seal of a page", StringType())])
_SENTINEL_TEMPLATE = '{"seal of a page":%d}'


def is_json(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one valid JSON value; false for null.

    The text is embedded as both a field value and an array element, since only a single value is valid in both positions.
    """

    def embed_twice(value: Column) -> Column:
        return F.concat(
            F.lit('{"member":'), value, F.lit(',"element":['), value, F.lit("]}")
        )

    return _decode(text, _SENTINEL_SCHEMA, _SENTINEL_TEMPLATE, embed_twice).isNotNull()


def is_array(valid_json: Column | str) -> Column:
    """Check whether a valid JSON string is an array."""
    return as_column(valid_json).rlike(r"\A\s*+\[")


def is_object(valid_json: Column | str) -> Column:
    """Check whether a valid JSON string is an object."""
    return as_column(valid_json).rlike(r"\A\s*+\{")


def parse_records(text: Column | str, fields: Sequence[str]) -> Column:
    """Parse a JSON array of objects into structs of strings; return null for any other input.

    Strings yield their content, and other values yield their source text without whitespace between tokens. Missing
    keys are null, keys not in ``fields`` are ignored, and duplicate keys keep the last value.
    """
    record_schema = StructType([StructField(field, StringType()) for field in fields])
    preprocess = partial(_quote_values, fields=fields)
    return _object_array_or_null(
        _decode(text, ArrayType(record_schema), f'[{{"{fields[0]}":%d}}]', preprocess)
    )


def parse_objects(text: Column | str) -> Column:
    """Like ``parse_records``, but for an unknown schema: parse each object into a map of all its fields."""
    return _parse_as_maps(text, _quote_values)


def member_types(text: Column | str) -> Column:
    """Like ``parse_objects``, with ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object`` as values."""

    def strip_value_contents(page: Column) -> Column:
        collapsed = _rewrite_nested(
            page,
            lambda nested: F.concat(
                F.left(nested, F.lit(1)), F.right(nested, F.lit(1))
            ),
        )
        stripped = F.regexp_replace(
            collapsed,
            rf'({_STRING_PATTERN})(?=\s*+:)|("){_STRING_CONTENT_PATTERN}(")',
            "$1$2$3",
        )
        return F.when(count_objects(page).isNotNull(), stripped)

    def infer_type(_: Column, value: Column) -> Column:
        return (
            F.when(value == "", "string")
            .when(value.isNull(), "null")
            .when(value == "[]", "array")
            .when(value == "{}", "object")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    return F.transform(
        _parse_as_maps(text, strip_value_contents),
        lambda field_map: F.transform_values(field_map, infer_type),
    )


def count_objects(text: Column | str) -> Column:
    """Return the length of a JSON array of objects, or null for any other input. Values are validated, then discarded."""
    return F.array_size(
        _object_array_or_null(
            _decode(text, ArrayType(_SENTINEL_SCHEMA), f"[{_SENTINEL_TEMPLATE}]")
        )
    )


def extract_integer_field(valid_object: Column | str, key: str) -> Column:
    """Return the value of ``key`` if it is a 64-bit integer with no quotes, fraction or exponent; otherwise null."""
    value = F.from_json(valid_object, StructType([StructField(key, VariantType())]))[
        key
    ]
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def extract_field_values(valid_array: Column | str, key: str) -> Column:
    """Extract ``key`` as a string from each object in a JSON array, skipping non-object elements."""
    elements = F.from_json(
        _quote_numbers(as_column(valid_array)), ArrayType(VariantType())
    )
    objects = F.filter(elements, lambda element: F.to_json(element).startswith("{"))
    fallback_values = F.transform(
        objects, lambda element: F.try_variant_get(element, f"$['{key}']", "string")
    )
    return F.coalesce(parse_records(valid_array, [key])[key], fallback_values)


def _quote_numbers(text: Column) -> Column:
    return F.regexp_replace(text, _REFORMATTED_NUMBER_PATTERN, '":"$1"')


def _needs_full_scan(page: Column, fields: Sequence[str]) -> Column:
    """Detect cases ``_quote_numbers`` may miss: nested values, and numbers whose key does not end in a word character.

    If ``fields`` is given and contains only word characters, only those fields and keys with escapes need checking.
    """
    if not fields or not re.fullmatch(r"\w+", "".join(fields), re.ASCII):
        return page.rlike(r'"(?:\s*+:\s*+[\[{]|(?<!\w")\s*+:\s*+[-\d])')
    nested_pattern = r":\s*+[\[{]"
    return page.rlike(nested_pattern) & page.rlike(
        rf'(?:"(?:{"|".join(fields)})|\\[^"\\]*+)"\s*+{nested_pattern}'
    )


def _quote_values(page: Column, fields: Sequence[str] = ()) -> Column:
    """Quote the values that the parser would reformat, so that their source text is preserved."""

    def quote_nested(nested: Column) -> Column:
        minified = F.regexp_replace(nested, rf"({_STRING_PATTERN})|\s++", "$1")
        return F.concat(
            F.lit('"'), F.regexp_replace(minified, r'["\\]', r"\\$0"), F.lit('"')
        )

    quoted = F.regexp_replace(
        _rewrite_nested(page, quote_nested),
        rf'\G((?:[^-"\d]++|{_STRING_PATTERN})*+)([-+.\deE]++)',
        '$1"$2"',
    )
    validated = F.when(count_objects(page).isNotNull(), quoted)
    return F.when(_needs_full_scan(page, fields), validated).otherwise(
        _quote_numbers(page)
    )


def _rewrite_nested(valid_page: Column, rewrite: Callable[[Column], Column]) -> Column:
    """Apply ``rewrite`` to the source text of every record field whose value is an array or object.

    The page is split after every bracket outside a string. If the i-th bracket is the k-th opening bracket (both
    zero-based), then i - k closing brackets precede it. This gives each bracket's nesting depth without recursion.
    """

    def rewrite_segments(segments: Column) -> Column:
        def find_brackets(square: str, curly: str) -> Column:
            indices = F.transform(
                segments,
                lambda segment, i: F.when(
                    segment.endswith(square) | segment.endswith(curly), i
                ),
            )
            return F.array_compact(indices)

        def join_segments(start_exclusive: Column, end_inclusive: Column) -> Column:
            return F.array_join(
                F.slice(segments, start_exclusive + 2, end_inclusive - start_exclusive),
                "",
            )

        def assemble_page(end_indices: Column) -> Column:
            def rewrite_value_with_prefix(start: Column, value_index: Column) -> Column:
                prefix = join_segments(end_indices[value_index], start)
                nested = F.concat(
                    F.right(segments[start], F.lit(1)),
                    join_segments(start, end_indices[value_index + 1]),
                )
                return F.concat(F.left(prefix, F.length(prefix) - 1), rewrite(nested))

            start_indices = F.filter(
                find_brackets("[", "{"), lambda i, k: k - (i - k) == 2
            )
            suffix = join_segments(F.element_at(end_indices, -1), F.size(segments) - 1)
            return F.concat(
                F.array_join(F.transform(start_indices, rewrite_value_with_prefix), ""),
                suffix,
            )

        return _let(
            F.array_prepend(
                F.filter(find_brackets("]", "}"), lambda i, k: (i - k) - k == 3), -1
            ),
            assemble_page,
        )

    return _let(
        F.regexp_extract_all(
            valid_page, F.lit(rf'\G(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\[\]{{}}]'), 0
        ),
        rewrite_segments,
    )


def _parse_as_maps(
    text: Column | str, preprocess: Callable[[Column], Column]
) -> Column:
    """Parse a page's objects into maps. The parser retains duplicate keys, so keep only the last value for each."""

    def deduplicate_keys(field_map: Column) -> Column:
        entries = F.map_entries(field_map)
        keys = F.map_keys(field_map)
        size = F.size(field_map)
        last_entries = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, size), entry["key"]
            ),
        )
        return F.when(F.size(F.array_distinct(keys)) == size, field_map).otherwise(
            F.map_from_entries(last_entries)
        )

    objects = _decode(
        text, ArrayType(MapType(StringType(), StringType())), '[{"":%d}]', preprocess
    )
    return F.transform(_object_array_or_null(objects), deduplicate_keys)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _decode(
    text: Column | str,
    data_type: DataType,
    sentinel_template: str,
    preprocess: Callable[[Column], Column] = as_column,
) -> Column:
    """Parse ``text`` into a single-element array, or return null unless it is exactly one value of ``data_type``.

    The text is parsed as the middle of three array elements. The outer two are sentinels containing a hash
    of the text, formatted with ``sentinel_template``. They only match if the parser consumed the entire
    text and found exactly one balanced value.
    """
    text = as_column(text)
    sentinel = F.format_string(sentinel_template, F.xxhash64(text))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        preprocess(text),
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = StructType(
        [
            StructField("items", ArrayType(data_type)),
            StructField("broken", StringType()),
        ]
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        sentinels_match = F.get(items, 0).cast("string") == F.get(items, 2).cast(
            "string"
        )
        return F.when(
            parsed["broken"].isNull() & (F.size(items) == 3) & sentinels_match,
            F.slice(items, 2, 1),
        )

    return _let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), validate_and_unwrap)


def _object_array_or_null(decoded: Column) -> Column:
    """Unwrap the array in ``decoded``, or return null if any element is a JSON ``null`` instead of an object."""
    return F.get(
        F.filter(
            decoded,
            lambda objects: ~F.exists(objects, lambda element: element.isNull()),
        ),
        0,
    )

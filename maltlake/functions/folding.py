"""ASCII folding for text normalization.

The steps are: lowercase, decompose (NFKD), strip combining marks, replace each run of characters
outside ``a-z0-9`` with one underscore, and trim underscores. Spark has no Unicode decomposition, but
the first three steps apply per character, so they are precomputed into a lookup table from the
Unicode database and applied with built-in string functions.
"""

from __future__ import annotations

import re
import string
import sys
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from maltlake.functions.columns import as_column

SEPARATOR_PATTERN = "[^a-z0-9]+"


def fold(text: Column | str) -> Column:
    """Normalize ``text`` with ASCII folding: ``' São Paulo '`` becomes ``'sao_paulo'``.

    Nulls are preserved. Text with no Latin letters or digits becomes the empty string.
    """
    text = as_column(text)
    folded = F.when(is_ascii(text), F.lower(text)).otherwise(
        transliterate(text, folded_characters())
    )
    words = F.trim(F.regexp_replace(folded, SEPARATOR_PATTERN, " "))
    return F.replace(words, F.lit(" "), F.lit("_"))


def is_ascii(text: Column) -> Column:
    """Check whether ``text`` is ASCII-only and therefore needs no transliteration."""
    return F.octet_length(text) == F.length(text)


@cache
def folded_characters() -> dict[str, str]:
    """Build the folding lookup table, omitting characters that are unchanged or fold to just a separator."""
    table = dict(zip(string.ascii_uppercase, string.ascii_lowercase, strict=True))
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.decomposition(char) or unicodedata.combining(char):
            decomposed = unicodedata.normalize("NFKD", char.lower())
            base_chars = "".join(
                component
                for component in decomposed
                if unicodedata.combining(component) == 0
            )
            table[char] = re.sub(SEPARATOR_PATTERN, "_", base_chars)
    return {
        char: replacement for char, replacement in table.items() if replacement != "_"
    }


def transliterate(text: Column, char_map: Mapping[str, str]) -> Column:
    """Replace characters using ``char_map``, whose values may only contain ``a-z0-9_``.

    ``translate`` handles replacements of at most one character. Longer ones (ligatures, fractions) are
    rare, so only strings that need one are split into individual characters.
    """
    single_char_map = {
        char: replacement
        for char, replacement in char_map.items()
        if len(replacement) == 1
    }
    deleted_chars = [char for char, replacement in char_map.items() if not replacement]
    multi_char_map = {
        char: replacement
        for char, replacement in char_map.items()
        if len(replacement) > 1
    }
    expandable_chars = "".join(multi_char_map)
    expansions = F.split(F.lit(",".join(multi_char_map.values())), ",")

    def expand_char(char: Column) -> Column:
        return F.coalesce(
            F.get(expansions, F.instr(F.lit(expandable_chars), char) - 1), char
        )

    expanded_text = F.array_join(F.transform(F.split(text, ""), expand_char), "")
    text = F.when(F.translate(text, expandable_chars, "") == text, text).otherwise(
        expanded_text
    )
    return F.translate(
        text,
        "".join([*single_char_map, *deleted_chars]),
        "".join(single_char_map.values()),
    )

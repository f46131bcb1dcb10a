"""A romanized match key for place names that, unlike ASCII folding, preserves every letter.

Folding turns ``Großwelden`` into ``gro_welden`` and every Cyrillic name into ``''``. Romanization transliterates
special Latin letters, Cyrillic and kana to ``a-z`` and leaves the letters of other scripts unchanged.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from maltlake.functions.folding import is_ascii, transliterate

# A common Latin transliteration of the Cyrillic letters that have no Unicode decomposition.
_CYRILLIC = (
    "а:a б:b в:v г:g д:d е:e ж:zh з:z и:i к:k л:l м:m н:n о:o п:p р:r с:s т:t у:u ф:f х:h ц:ts ч:ch ш:sh "
    "щ:shch ъ: ы:y ь: э:e ю:yu я:ya є:ye і:i ј:j ґ:g"
)

# Matches Unicode names that contain a transliteration, such as LATIN SMALL LETTER L WITH STROKE or KATAKANA LETTER KA.
_UNICODE_LETTER_NAME_PATTERN = re.compile(
    r"(?:LATIN SMALL (?:LETTER|LIGATURE)|(?:KATAKANA|HIRAGANA) LETTER) (?:DOTLESS |SMALL )?([A-Z]{1,2})(?: WITH .*)?"
)


def romanize(text: Column | str) -> Column:
    """Lowercase ``text``, transliterate it to Latin letters where possible, and join its words with underscores."""
    lowercased = F.lower(text)
    romanized = F.when(is_ascii(lowercased), lowercased).otherwise(
        transliterate(lowercased, _build_romanization_table())
    )
    return F.replace(
        F.trim(F.regexp_replace(romanized, r"[^\p{L}\p{M}\p{N}]+", " ")),
        F.lit(" "),
        F.lit("_"),
    )


@cache
def _build_romanization_table() -> dict[str, str]:
    cyrillic_map = dict(entry.split(":") for entry in _CYRILLIC.split())

    @cache
    def romanize_char(component: str) -> str:
        name_match = _UNICODE_LETTER_NAME_PATTERN.fullmatch(
            unicodedata.name(component, "")
        )
        return (
            ""
            if unicodedata.combining(component)
            else (
                name_match[1].lower()
                if name_match
                else cyrillic_map.get(component, component)
            )
        )

    table = {}
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if char.isalnum() or unicodedata.combining(char):
            table[char] = "".join(
                map(romanize_char, unicodedata.normalize("NFKD", char).casefold())
            )
    return {
        char: replacement
        for char, replacement in table.items()
        if re.fullmatch("[a-z0-9]*", replacement)
    }

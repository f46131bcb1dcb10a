import re
import sys
import unicodedata

import pytest

from maltlake.functions.folding import fold
from maltlake.functions.romanization import romanize
from tests.support import evaluate_column_function

EXAMPLES = {
    " São Paulo ": "sao_paulo",
    "São\tPAULO": "sao_paulo",
    "__x---Y__z__": "x_y_z",
    "™ Co": "co",
    "Straße": "stra_e",
    "Łódź": "odz",
    "ﬁne 🍺 ½ pint": "fine_1_2_pint",
    "İzmir": "izmir",
    "Ｔｏｋｙｏ": "tokyo",
    "Москва": "",
    "!!!": "",
    "": "",
    None: None,
}


def reference_fold(text):
    base_chars = (
        char
        for char in unicodedata.normalize("NFKD", text.lower())
        if unicodedata.combining(char) == 0
    )
    return "_".join(re.findall("[a-z0-9]+", "".join(base_chars)))


def test_fold_matches_examples(spark):
    assert evaluate_column_function(spark, EXAMPLES, fold) == list(EXAMPLES.values())


def test_fold_is_idempotent(spark):
    assert evaluate_column_function(spark, EXAMPLES.values(), fold) == list(
        EXAMPLES.values()
    )


def test_fold_matches_reference_for_every_code_point(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "a" + "B".join(characters[start : start + 50]) + "9"
        for start in range(0, len(characters), 50)
    ]
    assert evaluate_column_function(spark, texts, fold) == [
        reference_fold(text) for text in texts
    ]


def test_fold_does_not_truncate_long_text(spark):
    text = "Ünter den ﬁnden, " * 20_000 + "END"
    assert evaluate_column_function(spark, [text], fold) == [reference_fold(text)]


@pytest.mark.parametrize(
    ("spelling", "key"),
    [
        ("Großwelden", "grosswelden"),
        ("Łódź", "lodz"),
        ("Москва", "moskva"),
        ("サカタ", "sakata"),
        ("北京 市", "北京_市"),
    ],
)
def test_romanize_handles_letters_dropped_by_fold(spark, spelling, key):
    assert evaluate_column_function(spark, [spelling], romanize) == [key]

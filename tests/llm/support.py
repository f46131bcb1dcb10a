"""Builders for small test corpora and a reference implementation of word tokenization. All texts are synthetic."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "  two  Words ",
    "ÉCOLE école İstanbul K",
    "no\xa0break em　wide \x85next\x1cline",
    "a \x00 null, a ▁sign, ▁ <s> <unk> </s> <|endoftext|> and <0x0A>",
    "日本語の文には空白がない 🍺🍻 𝔘𝔫𝔦 �",
    "line\r\nends\n\n\n    indented        far",
]


def documents(spark, texts, source="web"):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df, *names):
    return df.withColumns({name: F.lit("clash") for name in (*names, "odd.name`")})


def lowercase_ascii(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_random_text(rng, num_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}

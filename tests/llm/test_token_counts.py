import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from maltlake.llm.token_counts import token_count, with_token_counts
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, evaluate_column_function, table

FRAGMENTS = [
    *" " * 12,
    *"\n\r\t\xa0 　▁.'1é語🍺",
    "the",
    "'s",
    "Ing",
    "<s>",
    "<|endoftext|>",
    "é",
    "́",
]


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def reference_token_counts(path, texts):
    if path.suffix == ".model":
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    return list(
        map(
            len,
            Tokenizer.from_file(str(path)).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_reference_tokenizer_on_full_texts(spark, name):
    rng, path = random.Random(1), tokenizer_file(name)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 30_000),
        "ab" * 20_000,
        " " * 5000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)]
    counts = evaluate_column_function(
        spark, texts, lambda text: token_count(text, path, batch_bytes=10_000)
    )
    assert counts == reference_token_counts(path, [text or "" for text in texts])


def test_text_is_not_split_or_truncated_when_tokens_span_words(spark, tmp_path):
    tokenizer = Tokenizer(BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "spanning.json"))
    assert evaluate_column_function(
        spark, ["a " * 9], lambda text: token_count(text, tmp_path / "spanning.json")
    ) == [9]


def test_counts_tokens_for_every_row_and_overwrites_conflicting_columns(spark):
    docs = table(
        spark, DOCUMENT_SCHEMA, [(1, "é", None), (1, "é", None), (None, None, None)]
    )
    result = with_token_counts(
        with_conflicting_columns(docs, "n_tokens"),
        tokenizer_file("piece_bpe_32k.model"),
    )
    assert to_multiset(result, "doc_id", "n_bytes", "n_tokens") == {
        (1, 2, 1): 2,
        (None, 0, 0): 1,
    }


def test_rejects_unsupported_tokenizer_file_format():
    with pytest.raises(ValueError, match="neither"):
        token_count("text", "ranks.txt")

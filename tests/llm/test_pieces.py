import random
import tracemalloc
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from maltlake.llm import pieces
from maltlake.llm.piece_lattice import SCORE_UNIT
from maltlake.llm.pieces import PieceCodec, apply_edits, encode_batch
from maltlake.llm.queries import get_piece_model_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import table


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(get_piece_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_piece_model_path()))


def all_segmentations(processor, text):
    if not text:
        return [()]
    prefix_pieces = [
        (length, processor.piece_to_id(text[:length].replace(" ", "▁")))
        for length in range(1, len(text) + 1)
    ]
    prefix_encodings = [
        (length, (piece_id,))
        for length, piece_id in prefix_pieces
        if not processor.is_unknown(piece_id)
    ]
    if processor.is_unknown(prefix_pieces[0][1]):
        prefix_encodings.append(
            (
                1,
                tuple(
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[0].encode()
                ),
            )
        )
    return [
        ids + suffix_ids
        for length, ids in prefix_encodings
        for suffix_ids in all_segmentations(processor, text[length:])
    ]


def enumerate_encoding_paths(encoding):
    paths = [(encoding["score"], tuple(encoding["ids"]))]
    for alternative in encoding["alternatives"]:
        ids = list(encoding["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["start"] : edit["stop"]] = edit["ids"]
        paths.append((alternative["score"], tuple(ids)))
    return paths


@pytest.mark.parametrize("n_best", [1, 2, 3, 12])
def test_n_best_segmentations_match_brute_force(codec, library, n_best):
    rng = random.Random(1)
    fragments = [" ", " a", "in", " in", "the", "é", "ла", "\n", "🍺", "7", ".", "aa"]
    texts = [
        "",
        "7",
        " in in in in",
        *("".join(rng.choices(fragments, k=6)) for _ in range(150)),
    ]
    for text, encoding in zip(
        texts,
        encode_batch(codec.vocabulary, pa.array(texts), n_best).to_pylist(),
        strict=True,
    ):
        paths, segmentations = enumerate_encoding_paths(encoding), all_segmentations(
            library, text
        )
        scores = {
            ids: codec.vocabulary.scores[list(ids)].sum() * SCORE_UNIT
            for ids in segmentations
        }
        assert [score for score, _ in paths] == sorted(scores.values(), reverse=True)[
            :n_best
        ]
        assert all(scores[ids] == score for score, ids in paths)
        assert len(set(paths)) == len(paths)


def test_segmentation_is_independent_of_batching(codec):
    texts = [" aaaaaaaaaaaaa in in", " other aaaa", "-" * 50]
    individual_encodings = [
        encode_batch(codec.vocabulary, pa.array([text]), 5)[0].as_py() for text in texts
    ]
    assert (
        encode_batch(codec.vocabulary, pa.array(texts[::-1]), 5).to_pylist()
        == individual_encodings[::-1]
    )


def test_segmentation_is_independent_of_lattice_size(codec, monkeypatch):
    texts = pa.array(
        [*(text or "" for text in EDGE_CASE_TEXTS), " aaaaaaaaaaaaa in in", "-" * 50]
    )
    single_lattice_encodings = encode_batch(codec.vocabulary, texts, 5)
    monkeypatch.setattr(pieces, "_LATTICE_BYTES", 7)
    assert encode_batch(codec.vocabulary, texts, 5) == single_lattice_encodings
    assert encode_batch(codec.vocabulary, pa.array([""]), 5).to_pylist() == [
        {"ids": [], "score": 0, "alternatives": []}
    ]


def test_peak_memory_is_bounded_for_long_text_of_distinct_words(codec, library):
    text = "".join(random.Random(3).choices(ascii_lowercase + "   ", k=1_000_000))
    tracemalloc.start()
    try:
        encoded = encode_batch(codec.vocabulary, pa.array([" " + text]), 4)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * len(text)
    assert [
        library.decode(list(ids))
        for _, ids in enumerate_encoding_paths(encoded[0].as_py())
    ] == [text] * 4


def test_every_segmentation_decodes_to_original_text(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(random.Random(2), 30_000),
        "a" * 5000,
        " " * 5000,
    ]
    docs = documents(spark, texts).union(
        table(spark, DOCUMENT_SCHEMA, [(None, "twice", None)] * 2)
    )
    encoded = codec.with_pieces(
        with_conflicting_columns(docs, "ids", "score", "n_tokens"), n_best=3
    )
    alternative_ids = F.transform(
        "alternatives",
        lambda alternative: apply_edits(F.col("ids"), alternative["edits"]),
    )
    paths = encoded.select(
        "text", F.explode(F.array_prepend(alternative_ids, F.col("ids"))).alias("ids")
    )
    decoded = paths.withColumn("decoded", codec.decode("ids")).toArrow().to_pylist()
    assert {row["text"] for row in decoded} == {*texts, "twice"}
    assert sum(row["text"] == "twice" for row in decoded) == 2 * 3
    assert all(
        row["decoded"] == library.decode(row["ids"]) == (row["text"] or "")
        for row in decoded
    )


def test_decodes_external_and_invalid_token_ids(spark, codec, library):
    ids = [
        [1, *library.encode("Hello,  wörld 🍺"), 2],
        [library.piece_to_id("<0xC3>")],
        [99_999, None],
        [],
        None,
    ]
    decoded = (
        table(spark, "ids array<int>", [(row,) for row in ids])
        .select(codec.decode("ids"))
        .collect()
    )
    assert [text for (text,) in decoded] == ["Hello,  wörld 🍺", "�", "⁇  ⁇ ", "", None]

"""Exact token counts, computed by batch encoding in an Arrow UDF that returns only lengths.

Texts are rebatched by byte size and split into chunks at boundaries that no token can cross. A long text then
costs no more than its chunks, and duplicate chunks within a batch are encoded once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from maltlake.llm.arrays import (
    split_by_bytes,
    split_texts_at,
    sum_segments,
    rebatch_texts,
    unpack_bytes,
)
from maltlake.llm.columns import text_or_empty

DEFAULT_BATCH_BYTES = 8 << 20

# Input size per tokenizer call, which bounds the number of token ids held in memory.
_MAX_BYTES_PER_CALL = 256 << 10

# Prepended to mid-text chunks so that the tokenizer does not treat them as the start of a text.
_DUMMY_PREFIX = "a"


class SentencePieceCounter:
    """Counts tokens with a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        self.ends_tokens_at_spaces = not any(
            "▁" in piece.lstrip("▁") or " " in piece for piece in pieces
        )

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]


class HuggingFaceCounter:
    """Counts tokens with a Hugging Face ``tokenizers`` file, ignoring its truncation and padding settings."""

    def __init__(self, model: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.ends_tokens_at_spaces = self._splits_words() and not any(
            " " in token["content"] or token["rstrip"]
            for token in json.loads(model)["added_tokens"]
        )

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return [
            len(encoding)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _splits_words(self) -> bool:
        """Check whether the pre-tokenizer splits on spaces regardless of the surrounding character classes."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        probes = [f"{left} {right}" for left in "aZ1.'é語" for right in "aZ1.'é語"]
        normalized = map(normalizer.normalize_str, probes) if normalizer else probes
        return pre_tokenizer is not None and all(
            len(pre_tokenizer.pre_tokenize_str(probe)) > 1 for probe in normalized
        )


_COUNTERS_BY_SUFFIX = {".model": SentencePieceCounter, ".json": HuggingFaceCounter}


def token_count(
    text: Column | str,
    tokenizer_file: str | os.PathLike,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Column:
    """Return the token count that the tokenizer's own library gives the whole text, without added special tokens.

    ``tokenizer_file`` is a ``.model`` or ``.json`` file. It ships with the job, so executors need no local copy.
    Null and empty texts have 0 tokens. A span with no safe split point is encoded whole regardless of length, as
    is every text if the tokenizer has tokens that cross word boundaries.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _COUNTERS_BY_SUFFIX:
        raise ValueError(f"{path.name} is neither a .model nor a .json file")
    counter_cls = _COUNTERS_BY_SUFFIX[path.suffix]
    model = path.read_bytes()

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(model)
        for texts in rebatch_texts(batches, batch_bytes):
            count_fn = (
                _count_tokens_chunked
                if counter.ends_tokens_at_spaces
                else _count_tokens_unchunked
            )
            yield pa.array(count_fn(counter, texts), pa.int64())

    return count_tokens(text_or_empty(text))


def with_token_counts(
    docs: DataFrame, tokenizer_file: str | os.PathLike, text: Column | str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's text, replacing existing columns with those names."""
    n_bytes = F.octet_length(text_or_empty(text)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(text, tokenizer_file)}
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces in UTF-8 ``data`` that directly follow a visible character.

    All non-ASCII whitespace characters and SentencePiece's space marker have the lead byte C2, E1, E2 or E3.
    """
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    last, second_last, third_last = (data[spaces - lookback] for lookback in (1, 2, 3))
    return spaces[
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    ]


def _count_tokens_chunked(
    counter: SentencePieceCounter | HuggingFaceCounter, texts: pa.Array
) -> np.ndarray:
    data, offsets = unpack_bytes(texts)
    chunks, chunk_offsets = split_texts_at(data, offsets, _find_safe_split_points(data))
    encoded = chunks.dictionary_encode()
    unique_chunk_lengths = (
        _count_tokens_unchunked(counter, encoded.dictionary, _DUMMY_PREFIX)
        - counter.lengths([_DUMMY_PREFIX])[0]
    )
    lengths = unique_chunk_lengths[encoded.indices.to_numpy()]
    first_chunk_indices = chunk_offsets[:-1][np.diff(chunk_offsets) > 0]
    lengths[first_chunk_indices] = _count_tokens_unchunked(
        counter, chunks.take(first_chunk_indices)
    )
    return sum_segments(lengths, chunk_offsets)


def _count_tokens_unchunked(
    counter: SentencePieceCounter | HuggingFaceCounter, texts: pa.Array, lead: str = ""
) -> np.ndarray:
    lengths = np.zeros(len(texts), np.int64)
    for batch_slice in split_by_bytes(texts, _MAX_BYTES_PER_CALL):
        utf8_texts = texts[batch_slice].cast(pa.binary()).to_pylist()
        lengths[batch_slice] = counter.lengths(
            [lead + text.decode(errors="replace") for text in utf8_texts]
        )
    return lengths

"""Splitting a batch of texts into words, inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from maltlake.llm.arrays import lengths_to_offsets, sum_segments


class TokenizedTexts(NamedTuple):
    """The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def positions_in(self, vocabulary: pa.Array) -> np.ndarray:
        """For every word of every text its position in ``vocabulary``, or -1."""
        found = pc.index_in(
            self.distinct, value_set=vocabulary.cast(self.distinct.type)
        )
        return found.fill_null(-1).to_numpy()[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case A to Z in non-null ``texts`` and split them at ASCII white space."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = pieces.flatten()
    is_word = pc.greater(pc.binary_length(flat), 0)
    counts = sum_segments(
        np.asarray(is_word), lengths_to_offsets(pc.list_value_length(pieces).to_numpy())
    )
    encoded = flat.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )

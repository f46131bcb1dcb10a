"""SentencePiece encoding with N-best segmentation, and decoding.

Each text is split at boundaries that no piece can cross, giving a chain of small independent lattices. Spans are
deduplicated within a batch, and Viterbi runs on size-bounded chunks of them, so a long text needs no large lattice.
The N best paths of a text can differ from the best path only in the N - 1 spans with the smallest score margins, so
backward A* searches only those.

Text is not normalised, and a literal ``▁`` is encoded as byte pieces, so every segmentation round-trips exactly,
both here and in the SentencePiece library. For a BPE model the best path may differ from the merge-based encoding.
"""

from __future__ import annotations

import json
import os
from base64 import b64encode
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from maltlake.functions.columns import as_column
from maltlake.llm.arrays import (
    split_by_bytes,
    split_texts_at,
    pack_lists,
    sum_segments,
    rebatch_texts,
    unpack_bytes,
)
from maltlake.llm.columns import text_or_empty
from maltlake.llm.piece_lattice import (
    UNREACHABLE_SCORE,
    SCORE_UNIT,
    Lattice,
    Vocabulary,
)

_IDS = pa.list_(pa.int32())
_EDIT = pa.struct({"start": pa.int32(), "stop": pa.int32(), "ids": _IDS})
_ALTERNATIVES = pa.list_(pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT)}))
_ENCODING = pa.struct(
    {"ids": _IDS, "score": pa.float64(), "alternatives": _ALTERNATIVES}
)

_BATCH_BYTES = 1 << 20

# A lattice uses over 100 times as much memory as its input spans.
_LATTICE_BYTES = 64 << 10


class PieceCodec:
    """Encodes and decodes columns with a ``.model`` file. It ships with the job, so executors need no local copy."""

    def __init__(self, model_file: str | os.PathLike) -> None:
        self.vocabulary = Vocabulary(Path(model_file).read_bytes())

    def encode(self, text: Column | str, n_best: int = 4) -> Column:
        """Return the top ``n_best`` segmentations of the whole text, or all of them if there are fewer.

        The result holds the best segmentation's piece ``ids`` and ``score`` (natural log), with the rest in
        ``alternatives``, best first. Alternatives differ in only a few pieces, so each is stored as a ``score`` and
        ``edits``: the ``ids`` that replace the pieces in ``[start, stop)``. Tie-breaking is deterministic. Null and
        empty texts have no pieces, score 0 and no alternatives.
        """
        if n_best < 1:
            raise ValueError("n_best must be positive")
        vocabulary = self.vocabulary
        text = text_or_empty(text)

        @F.arrow_udf(from_arrow_type(_ENCODING))
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in rebatch_texts(batches, _BATCH_BYTES):
                yield encode_batch(vocabulary, texts, n_best)

        prefixed_text = F.when(text == "", text).otherwise(F.concat(F.lit(" "), text))
        return encode_pieces(prefixed_text if vocabulary.adds_space else text)

    def with_pieces(
        self, docs: DataFrame, n_best: int = 4, text: Column | str = "text"
    ) -> DataFrame:
        """Add ``n_tokens`` and the fields returned by ``encode``, replacing existing columns with those names."""
        encoding = self.encode(text, n_best)
        encoded_df = docs.withColumns(
            {field.name: encoding[field.name] for field in _ENCODING}
        )
        return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text entirely in the JVM. Null input returns null.

        Control pieces decode to the empty string, null or out-of-vocabulary ids to the unknown piece, and invalid
        UTF-8 bytes to U+FFFD.
        """
        surfaces_json = json.dumps(
            [b64encode(surface).decode() for surface in self.vocabulary.surfaces]
        )
        surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast(
            "array<string>"
        )
        unknown = F.lit(self.vocabulary.surfaces[self.vocabulary.unknown_id].decode())
        decoded_pieces = F.transform(
            as_column(ids),
            lambda piece_id: F.coalesce(F.get(surfaces, piece_id), unknown),
        )
        text = F.make_valid_utf8(F.array_join(decoded_pieces, ""))
        return (
            F.regexp_replace(text, r"\A ", "") if self.vocabulary.adds_space else text
        )


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's piece ids by applying its ``edits`` to the best segmentation's ``ids``."""

    def splice(pieces: Column, edit: Column) -> Column:
        suffix = F.slice(pieces, edit["stop"] + 1, F.size(pieces))
        return F.concat(F.slice(pieces, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, splice)


def encode_batch(
    vocabulary: Vocabulary, texts: pa.Array, n_best: int
) -> pa.StructArray:
    """Encode one batch of non-null texts."""
    data, offsets = unpack_bytes(texts)
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    parts, part_offsets = split_texts_at(
        data, offsets, np.flatnonzero(~vocabulary.joins.ravel()[byte_pairs]) + 1
    )
    encoded = parts.dictionary_encode()
    spans, (pieces, span_scores, margins) = (
        encoded.indices.to_numpy(),
        _find_best_paths(vocabulary, encoded.dictionary),
    )
    best_pieces = pieces.take(spans)
    piece_offsets = best_pieces.offsets.to_numpy()
    scores = sum_segments(span_scores[spans], part_offsets)

    bounds = pairwise(part_offsets.tolist())
    candidate_parts = [
        start + _find_lowest_margin_spans(margins[spans[start:stop]], n_best - 1)
        for start, stop in bounds
    ]
    candidate_spans = np.unique(spans[np.concatenate(candidate_parts)])
    lattice = Lattice(
        vocabulary, *unpack_bytes(encoded.dictionary.take(candidate_spans))
    )
    alternatives = []
    for indices, base_offset, score in zip(
        candidate_parts, piece_offsets[part_offsets[:-1]], scores.tolist(), strict=True
    ):
        ranges = (
            np.column_stack([piece_offsets[indices], piece_offsets[indices + 1]])
            - base_offset
        ).tolist()
        paths = _iter_alternative_paths(
            lattice, np.searchsorted(candidate_spans, spans[indices]), ranges, score
        )
        alternatives.append(list(islice(paths, n_best - 1)))
    ids = pack_lists(best_pieces.flatten(), piece_offsets[part_offsets])
    return pa.StructArray.from_arrays(
        [ids, scores * SCORE_UNIT, pa.array(alternatives, _ALTERNATIVES)],
        type=_ENCODING,
    )


def _find_best_paths(
    vocabulary: Vocabulary, spans: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each span's best segmentation, its score, and its margin over the second best."""
    chunks = split_by_bytes(spans, _LATTICE_BYTES) or [slice(0)]
    lattices = (Lattice(vocabulary, *unpack_bytes(spans[chunk])) for chunk in chunks)
    results = [
        (pack_lists(lattice.pieces, lattice.offsets), lattice.scores, lattice.margins)
        for lattice in lattices
    ]
    pieces, scores, margins = zip(*results, strict=True)
    return pa.concat_arrays(pieces), np.concatenate(scores), np.concatenate(margins)


def _find_lowest_margin_spans(margins: np.ndarray, limit: int) -> np.ndarray:
    """Return the sorted indices of up to ``limit`` lowest-margin spans, excluding spans with only one path."""
    indices = np.argsort(margins, kind="stable")[:limit]
    return np.sort(indices[margins[indices] < -UNREACHABLE_SCORE // 2])


def _iter_alternative_paths(
    lattice: Lattice, spans: np.ndarray, ranges: list[list[int]], best_score: int
) -> Iterator[tuple[float, list[tuple[int, int, list[int]]]]]:
    """Yield ``(score, edits)`` for paths that differ from the best path only in ``spans``, located at ``ranges``."""
    if not len(spans):
        return
    best_pieces = [
        lattice.pieces[lattice.offsets[span] : lattice.offsets[span + 1]].tolist()
        for span in spans
    ]
    other_spans_score = best_score - int(lattice.scores[spans].sum())
    for score, pieces in lattice.paths(spans):
        if edits := [
            (*bounds, ids)
            for bounds, ids, best in zip(ranges, pieces, best_pieces, strict=True)
            if ids != best
        ]:
            yield (other_spans_score + score) * SCORE_UNIT, edits

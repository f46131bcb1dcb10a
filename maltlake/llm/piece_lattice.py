"""SentencePiece segmentation lattices with Viterbi and N-best path search.

Scores are integers, in millionths of a nat, so that equal paths tie exactly and a search can break ties by depth.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from maltlake.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

SCORE_UNIT = 1e-6

# Sentinel score for a path that does not exist.
UNREACHABLE_SCORE = -(1 << 61)


class Vocabulary:
    """The pieces of a byte-fallback model, stored as UTF-8 with plain spaces and indexed by an array-backed trie.

    A unigram model's scores are log probabilities and are used unchanged. A BPE model has only ranks, which are
    not additive, so they are converted to log probabilities using Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "the model has no byte fallback, so it cannot spell every text"
            )
        self.unknown_id = processor.unk_id()
        self.adds_space = processor.encode("a", out_type=str)[0].startswith("▁")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_pieces = {
            i: processor.id_to_piece(i).replace("▁", " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        bytes_by_id = {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        bytes_by_id |= {i: piece.encode() for i, piece in normal_pieces.items()}
        self.surfaces = [
            bytes_by_id.get(i) or processor.decode([i]).encode() for i in ids
        ]
        self.is_character = np.array([len(normal_pieces.get(i, "")) == 1 for i in ids])
        self.scores = _compute_log_probabilities(
            np.array([processor.get_score(i) for i in ids]), list(normal_pieces)
        )

        # The transition from node ``n`` on ``byte`` has key ``n * 256 + byte``; transition k leads to node k + 1.
        transitions: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        self.joins = np.zeros((256, 256), bool)
        for i in normal_pieces:
            node = 0
            for byte in self.surfaces[i]:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            piece_by_node[node] = i
            for pair in pairwise(self.surfaces[i]):
                self.joins[pair] = True
        self.branches = pd.Index(list(transitions))
        self.piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )


class Lattice:
    """Segmentation lattices and forward Viterbi scores for a batch of non-empty byte strings (spans).

    A node is the position after a byte; node 0 is the shared start of every span. ``scores`` holds each span's
    best score and ``margins`` its difference from the second-best score. The best pieces of span ``i`` are
    ``pieces[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, span_offsets: np.ndarray
    ) -> None:
        span_ids = offsets_to_segment_ids(span_offsets)
        begin, target, self._piece = _find_edges(
            vocabulary, data, span_offsets[span_ids + 1]
        )
        span_start = span_offsets[span_ids][begin]
        self._source, self._score = (
            np.where(begin == span_start, 0, begin),
            vocabulary.scores[self._piece],
        )
        self._ends = span_offsets[1:]
        self._incoming = lengths_to_offsets(
            np.bincount(target, minlength=len(data) + 1)
        )
        self._forward, second_best, backpointers = self._viterbi(
            target, target - span_start
        )
        self.scores = self._forward[self._ends]
        self.margins = self.scores - second_best[self._ends]

        on_path = np.zeros(len(data) + 1, bool)
        nodes = self._ends
        while len(nodes):
            on_path[nodes] = True
            nodes = self._source[backpointers[nodes]]
            nodes = nodes[nodes > 0]
        self.pieces = self._piece[backpointers[on_path]]
        self.offsets = np.cumsum(on_path)[span_offsets]

    def paths(self, spans: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield every segmentation of the concatenated ``spans``, best first, as its score and per-span pieces.

        Uses backward A* search. A partial path's priority is its own score plus the forward score of its current
        node. This heuristic is exact, so no node is expanded unnecessarily.
        """
        ends = self._ends[spans].tolist()
        prefix_scores = lengths_to_offsets(self.scores[spans]).tolist()
        tie_breaker = count(1)
        heap = [(-prefix_scores[-1], len(ends) - 1, ends[-1], 0, 0, None)]
        while heap:
            _, span, node, _, score, path = heapq.heappop(heap)
            if not node and not span:
                yield score, _group_pieces_by_span(path, len(ends))
                continue
            if not node:
                span, node = span - 1, ends[span - 1]
            for edge in range(self._incoming.item(node), self._incoming.item(node + 1)):
                source = self._source.item(edge)
                new_score = score + self._score.item(edge)
                priority = prefix_scores[span] + self._forward.item(source) + new_score
                new_path = (span, self._piece.item(edge), path)
                heapq.heappush(
                    heap,
                    (-priority, span, source, next(tie_breaker), new_score, new_path),
                )

    def _viterbi(
        self, target: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's top two scores and best incoming edge. Vectorised across spans, one byte at a time."""
        best, second_best = np.full((2, len(self._incoming) - 1), UNREACHABLE_SCORE)
        best[0], backpointers = 0, np.zeros(len(best), np.int64)
        edges_by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        for start, stop in pairwise(
            np.unique(lengths_to_offsets(np.bincount(depth))).tolist()
        ):
            edges = edges_by_depth[start:stop]
            source = self._source[edges]
            score = self._score[edges]
            node = target[edges]
            path_score = best[source] + score
            np.maximum.at(best, node, path_score)
            np.maximum.at(backpointers, node, edges * (path_score == best[node]))
            np.maximum.at(
                second_best,
                node,
                np.where(
                    backpointers[node] == edges, second_best[source] + score, path_score
                ),
            )
        return best, second_best, backpointers


def _compute_log_probabilities(
    raw_scores: np.ndarray, normal_ids: list[int]
) -> np.ndarray:
    """Return fixed-point log probabilities. Byte and special pieces get the score of the rarest normal piece."""
    normal_scores = raw_scores[normal_ids]
    if (normal_scores == normal_scores.round()).all():
        ranks = 1 + np.argsort(np.argsort(-normal_scores, kind="stable"))
        normal_scores = -np.log(ranks * (1 / ranks).sum())
    scores = np.full(len(raw_scores), normal_scores.min())
    scores[normal_ids] = normal_scores
    return np.round(scores / SCORE_UNIT).astype(np.int64)


def _find_edges(
    vocabulary: Vocabulary, data: np.ndarray, span_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and id of every piece in ``data`` that fits within its span, sorted by end.

    The trie is traversed from all positions at once. Out-of-vocabulary characters fall back to byte pieces.
    """
    edges, has_piece = [], np.zeros(len(data), bool)
    begin = np.arange(len(data))
    node = np.zeros(len(data), np.int64)
    while len(begin):
        length = len(edges) + 1
        node = (
            vocabulary.branches.get_indexer(node * 256 + data[begin + length - 1]) + 1
        )
        piece = vocabulary.piece_at[node]
        starts = begin[piece >= 0]
        piece = piece[piece >= 0]
        edges.append((starts, starts + length, piece))
        has_piece[starts[vocabulary.is_character[piece], None] + np.arange(length)] = (
            True
        )
        is_active = (node > 0) & (begin + length < span_ends[begin])
        begin, node = begin[is_active], node[is_active]
    fallback_positions = np.flatnonzero(~has_piece)
    edges.append(
        (
            fallback_positions,
            fallback_positions + 1,
            vocabulary.byte_ids[data[fallback_positions]],
        )
    )
    begin, end, piece = map(np.concatenate, zip(*edges, strict=True))
    order = np.argsort(end, kind="stable")
    return begin[order], end[order], piece[order]


def _group_pieces_by_span(path: tuple | None, n_spans: int) -> list[list[int]]:
    pieces: list[list[int]] = [[] for _ in range(n_spans)]
    while path:
        span, piece, path = path
        pieces[span].append(piece)
    return pieces

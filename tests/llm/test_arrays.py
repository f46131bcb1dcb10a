import numpy as np
import pyarrow as pa

from maltlake.llm.arrays import (
    split_by_size,
    sum_segments,
    unpack_bytes,
    rebatch_by_key,
)
from maltlake.llm.words import split_words
from tests.llm.support import EDGE_CASE_TEXTS, words_of


def test_slices_cover_all_rows_and_are_balanced_by_size():
    sizes = np.array([10] * 50 + [1000, 0, 0] + [10] * 50)
    slices = split_by_size(sizes, 250)
    assert [row for chunk in slices for row in range(len(sizes))[chunk]] == list(
        range(len(sizes))
    )
    assert max(sizes[chunk][1:].sum() for chunk in slices) <= 250
    assert split_by_size(np.zeros(3, int), 250) == [slice(0, 3)]
    assert split_by_size(np.zeros(0, int), 250) == []


def test_empty_segments_sum_to_zero():
    assert sum_segments(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_unpack_bytes_respects_slice_bounds():
    data, offsets = unpack_bytes(pa.array(["skipped", "é", "", "b", "skipped"])[1:4])
    assert (data.tobytes().decode(), offsets.tolist()) == ("éb", [0, 2, 2, 3])


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2, 2], [], [2, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2],
        [3],
        [4],
    ]


def test_splits_words_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = split_words(pa.array(texts))
    actual = [
        words.distinct.take(codes).to_pylist()
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]
    assert actual == list(map(words_of, texts))

"""Hidden Markov language model, trained with Baum-Welch on a full corpus.

Each text is tokenized into words (split on ASCII whitespace, A to Z lower-cased) plus an end token. A null text is
treated as empty, so it has only the end token. The hidden states emit the most frequent words, the end token, and a
shared symbol for all other words. That symbol's probability is divided among its words by smoothed corpus count, so
the model, like the unigram baseline, is a distribution over the full vocabulary plus one unknown word.

The vocabulary grows with the corpus, so it stays in a table. Only its head, a bounded set of frequent words, is sent
to the tasks. The remaining tail words, each of which occurs rarely, have their counts looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.llm.arrays import (
    split_by_size,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_bytes,
    pack_lists,
    rebatch_rows,
    sum_segments,
    unpack_bytes,
)
from maltlake.llm.columns import text_or_empty
from maltlake.llm.markov import (
    HmmParams,
    add_expected_counts,
    compute_log10_likelihoods,
)
from maltlake.llm.words import split_words
from maltlake.operators.joins import null_safe_join
from maltlake.storage.scratch import materialize, temporary_tables

SMOOTHING = 0.1

# Cap the head vocabulary's word count and word length to bound the data sent to the tasks.
HEAD_VOCAB_SIZE = 1 << 18
_MAX_HEAD_WORD_BYTES = 64

# Training holds forward probabilities in memory for one batch of tokens at a time, so it splits long texts into
# consecutive chunks and treats each as an independent sequence. Scoring does not chunk texts.
_TOKENS_PER_BATCH = 1 << 19
_TOKENS_PER_CHUNK = 1_024


@dataclass(frozen=True)
class Lexicon:
    """Head vocabulary in descending frequency order, with training corpus totals.

    The first ``own_symbols`` words each have a symbol id. The next two ids are the other-word and end symbols.
    """

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    texts: int
    word_total: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.word_total + self.texts

    def symbol_masses(self) -> np.ndarray:
        """Return the smoothed count of each symbol."""
        word_counts = self.counts[: self.own_symbols]
        other_count = (
            self.word_total
            - word_counts.sum()
            + SMOOTHING * (self.distinct_words - len(word_counts) + 1)
        )
        return np.append(word_counts + SMOOTHING, [other_count, self.texts + SMOOTHING])

    def symbols(
        self, ranks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode head vocabulary ranks as symbols, appending an end symbol to each text. Return symbols and offsets."""
        encoded = np.where(
            (ranks >= 0) & (ranks < self.own_symbols), ranks, self.own_symbols
        ).astype(np.uint16)
        return np.insert(
            encoded, offsets[1:], self.own_symbols + 1
        ), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class LanguageModel:
    """Trained HMM language model. ``vocabulary`` contains every training ``word`` and its ``count``."""

    vocabulary: DataFrame
    lexicon: Lexicon
    chain: HmmParams


def train_language_model(
    docs_df: DataFrame,
    text_kinds: int = 8,
    word_classes: int = 2,
    iterations: int = 4,
    word_symbols: int = 30_000,
    head_words: int = HEAD_VOCAB_SIZE,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` of every row, including duplicates. Empty input yields an uninformative model.

    There are ``text_kinds * word_classes`` hidden states. This factorization only affects initialization, where a
    text stays within one topic, such as a language, and transitions freely between that topic's word classes.

    Texts are encoded once at two bytes per token and scanned on every iteration. Expected counts are summed per task
    and then aggregated by Spark. Only the model, whose size is fixed by the parameters, is collected to the driver.
    """
    num_states = text_kinds * word_classes
    if (
        min(text_kinds, word_classes) < 1
        or not 0 <= word_symbols < np.iinfo(np.uint16).max
    ):
        raise ValueError(
            "a model needs a state, and its symbols must fit into two bytes"
        )
    texts_df = docs_df.select(text_or_empty("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, count long")
    vocab_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(vocab_df, texts_df.count(), word_symbols, head_words)
    symbol_counts = lexicon.symbol_masses()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            words = split_words(batch["text"])
            symbols = lexicon.symbols(words.positions_in(lexicon.words), words.offsets)
            yield pa.record_batch({"symbols": pack_bytes(*symbols)})

    with temporary_tables(docs_df.sparkSession) as save_temp_table:
        encoded_df = save_temp_table(texts_df.mapInArrow(encode, "symbols binary"))
        topic_counts = _sum_counts(
            encoded_df, _add_topic_counts, text_kinds, len(symbol_counts)
        ).emission
        hmm = _run_m_step(
            _init_state_counts(topic_counts, word_classes, np.random.default_rng(seed)),
            symbol_counts,
        )
        for _ in range(iterations):
            hmm = _run_m_step(
                _sum_counts(
                    encoded_df, _make_e_step(hmm), num_states, len(symbol_counts)
                ),
                symbol_counts,
            )
    return LanguageModel(vocab_df, lexicon, hmm)


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the ``text`` of every row of ``docs_df`` without truncation, including duplicates and rows with a null id.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability under the
    smoothed unigram baseline) and ``score`` (log10 probability under the model). Other columns are ignored.
    """
    lexicon, hmm = model.lexicon, model.chain

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each time step is vectorized across texts, so batch texts of similar length together.
        sorted_batches = (
            batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
            for batch in batches
        )
        for rows in rebatch_rows(sorted_batches):
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    **_score_head_words(rows["text"], lexicon, hmm),
                }
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, score double, tail array<string>"
    with temporary_tables(docs_df.sparkSession) as save_temp_table:
        with_row_id_df = texts_df.mapInArrow(score_partition, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
        head_scores_df = save_temp_table(with_row_id_df)
        tail_words_df = null_safe_join(
            head_scores_df.select("row", F.explode("tail").alias("word")),
            model.vocabulary,
            ["word"],
            "left",
        )
        tail_scores_df = tail_words_df.groupBy("row").agg(
            F.count("count").alias("tail_known"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("tail_logs"),
        )
        vocab_size = lexicon.distinct_words + bool(lexicon.texts) + 1
        log_normalizer = F.col("n_tokens") * math.log10(
            lexicon.tokens + SMOOTHING * vocab_size
        )
        scores_df = head_scores_df.join(tail_scores_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("tail_known")).alias("n_known"),
            (F.col("log_counts") + F.zeroifnull("tail_logs") - log_normalizer).alias(
                "base_score"
            ),
            (F.col("score") + F.zeroifnull("tail_logs")).alias("score"),
        )
        return materialize(scores_df)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized = (split_words(rows["text"]) for rows in rebatch_rows([batch]))
        counts = [
            pa.table({"word": words.distinct, "count": np.bincount(words.codes)})
            for words in tokenized
        ]
        totals = (
            pa.concat_tables(counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _build_lexicon(
    vocab_df: DataFrame, num_texts: int, word_symbols: int, head_words: int
) -> Lexicon:
    """Build the lexicon, finding the head's frequency cutoff from a histogram to avoid sorting the full vocabulary."""
    eligible_df = vocab_df.filter(
        (F.col("count") > 1) & (F.octet_length("word") <= _MAX_HEAD_WORD_BYTES)
    )
    bucket_col = F.floor(8 * F.log2("count"))
    histogram = dict(
        sorted(eligible_df.groupBy(bucket_col).count().collect(), reverse=True)
    )
    cumulative_counts = zip(histogram, accumulate(histogram.values()), strict=True)
    cutoff = min(
        (bucket for bucket, num_words in cumulative_counts if num_words <= head_words),
        default=math.inf,
    )
    head = (
        eligible_df.filter(bucket_col >= cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    word_total, distinct_words = vocab_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    words = head["word"].combine_chunks()
    counts = head["count"].to_numpy()
    return Lexicon(
        words,
        counts,
        min(word_symbols, len(head)),
        num_texts,
        word_total,
        distinct_words,
    )


def _sum_counts(
    df: DataFrame,
    add_counts: Callable[[HmmParams, np.ndarray, np.ndarray], None],
    num_states: int,
    symbols: int,
) -> HmmParams:
    """Apply ``add_counts`` to all chunks of the encoded texts in ``df`` and sum the counts across partitions."""
    shape = (1 + num_states + symbols, num_states)
    state_cols = [f"state_{state}" for state in range(num_states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for chunks in _iter_chunk_batches(batch["symbols"]):
                add_counts(HmmParams.from_rows(counts), *chunks)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(counts[nonzero_rows].T)],
            ["row", *state_cols],
        )

    partial_df = df.mapInArrow(
        count_partition,
        ", ".join(["row long", *(f"{name} double" for name in state_cols)]),
    )
    rows, *sums = partial_df.groupBy("row").sum(*state_cols).toArrow().columns
    total = np.zeros(shape)
    total[rows.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return HmmParams.from_rows(total)


def _iter_chunk_batches(encoded: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, byte_offsets = unpack_bytes(encoded)
    symbols = data.view(np.uint16)
    offsets = byte_offsets // 2
    first_chunk = lengths_to_offsets(-(-np.diff(offsets) // _TOKENS_PER_CHUNK))
    text_idx = offsets_to_segment_ids(first_chunk)
    chunk_offsets = np.append(
        offsets[text_idx]
        + (np.arange(len(text_idx)) - first_chunk[text_idx]) * _TOKENS_PER_CHUNK,
        offsets[-1],
    )
    for batch in split_by_size(np.diff(chunk_offsets), _TOKENS_PER_BATCH):
        batch_offsets = chunk_offsets[batch.start : batch.stop + 1]
        yield symbols[
            batch_offsets[0] : batch_offsets[-1]
        ], batch_offsets - batch_offsets[0]


def _add_topic_counts(
    counts: HmmParams, symbols: np.ndarray, offsets: np.ndarray
) -> None:
    """Assign each chunk a topic based on its most frequent word, and add its symbol counts to that topic."""
    num_symbols, num_topics = counts.emission.shape
    chunk_ids = offsets_to_segment_ids(offsets)
    is_word = symbols < num_symbols - 2
    pairs, pair_counts = np.unique(
        chunk_ids[is_word] * num_symbols + symbols[is_word], return_counts=True
    )
    top_word_keys = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(
        top_word_keys,
        pairs // num_symbols,
        pair_counts * num_symbols + pairs % num_symbols,
    )
    flat_idx = (
        symbols.astype(np.int64) * num_topics
        + (top_word_keys % num_symbols % num_topics)[chunk_ids]
    )
    counts.emission[:] += np.bincount(flat_idx, minlength=counts.emission.size).reshape(
        num_symbols, num_topics
    )


def _init_state_counts(
    topic_counts: np.ndarray, num_classes: int, rng: np.random.Generator
) -> HmmParams:
    """Initialize counts by randomly splitting each topic's counts across its classes, with random class transitions."""
    num_topics = topic_counts.shape[1]
    num_states = num_topics * num_classes
    emission = topic_counts[:, :, None] * rng.dirichlet(
        np.ones(num_classes), topic_counts.shape
    )
    transition = np.kron(
        np.eye(num_topics), np.ones((num_classes, num_classes))
    ) * rng.exponential(num_states, (num_states, num_states))
    return HmmParams(np.zeros(num_states), transition, emission.reshape(-1, num_states))


def _make_e_step(hmm: HmmParams) -> Callable[[HmmParams, np.ndarray, np.ndarray], None]:
    """Return the E-step function. It uses float32, which is precise enough for counts and halves memory traffic."""
    hmm_float32 = HmmParams(*(param.astype(np.float32) for param in hmm))
    return lambda counts, symbols, offsets: add_expected_counts(
        counts, hmm_float32, symbols, offsets
    )


def _run_m_step(counts: HmmParams, symbol_counts: np.ndarray) -> HmmParams:
    """Run the Baum-Welch M-step. One pseudocount per symbol, spread over the states, avoids overfitting rare words."""
    state_prior = _normalize(counts.emission.sum(axis=0) + 1, axis=0)
    emission = _normalize(
        symbol_counts[:, None] * _normalize(counts.emission + state_prior, axis=1),
        axis=0,
    )
    start, transition = (
        _normalize(values + SMOOTHING, axis=-1)
        for values in (counts.start, counts.transition)
    )
    return HmmParams(start, transition, emission)


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def _score_head_words(
    texts: pa.Array, lexicon: Lexicon, hmm: HmmParams
) -> dict[str, np.ndarray | pa.Array]:
    """Compute partial scores. Words outside the head vocabulary are returned in ``tail`` for a later count lookup."""
    words = split_words(texts)
    ranks = words.positions_in(lexicon.words)
    in_tail = ranks < 0
    is_other = (ranks < 0) | (ranks >= lexicon.own_symbols)
    log_counts = np.append(np.log10(lexicon.counts + SMOOTHING), 0)[ranks]
    other_log_probs = np.where(
        is_other, log_counts - math.log10(lexicon.symbol_masses()[-2]), 0
    )
    log_likelihoods = compute_log10_likelihoods(
        hmm, *lexicon.symbols(ranks, words.offsets)
    )
    return {
        "n_tokens": np.diff(words.offsets) + 1,
        "n_known": sum_segments(~in_tail, words.offsets) + bool(lexicon.texts),
        "log_counts": sum_segments(log_counts, words.offsets)
        + math.log10(lexicon.texts + SMOOTHING),
        "score": log_likelihoods + sum_segments(other_log_probs, words.offsets),
        "tail": pack_lists(
            words.distinct.take(words.codes[in_tail]),
            lengths_to_offsets(sum_segments(in_tail, words.offsets)),
        ),
    }

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from maltlake.llm.arrays import lengths_to_offsets
from maltlake.llm.language_model import score_texts, train_language_model
from maltlake.llm.markov import (
    HmmParams,
    add_expected_counts,
    compute_log10_likelihoods,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, table

SEQUENCES = [[1], [0, 3, 3, 2, 1], [2, 0], [3, 3, 1], [0, 1]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    list(map(len, SEQUENCES))
)


@pytest.fixture
def chain():
    dirichlet = np.random.default_rng(1).dirichlet
    return HmmParams(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def path_probabilities(hmm, symbols):
    return {
        path: hmm.start[path[0]]
        * math.prod(hmm.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(hmm.emission[symbols, path])
        for path in product(range(len(hmm.start)), repeat=len(symbols))
    }


def test_likelihood_equals_sum_over_all_state_paths(chain):
    expected = [
        math.log10(sum(path_probabilities(chain, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert compute_log10_likelihoods(chain, *PACKED_SEQUENCES) == pytest.approx(
        expected
    )


def test_expected_counts_match_brute_force_enumeration(chain):
    actual, expected = np.zeros((2, 1 + 3 + 4, 3))
    add_expected_counts(HmmParams.from_rows(actual), chain, *PACKED_SEQUENCES)
    start, transition, emission = HmmParams.from_rows(expected)
    for symbols in SEQUENCES:
        paths = path_probabilities(chain, symbols)
        for path, probability in paths.items():
            posterior = probability / sum(paths.values())
            start[path[0]] += posterior
            np.add.at(emission, (symbols, list(path)), posterior)
            for state_pair in pairwise(path):
                transition[state_pair] += posterior
    assert actual == pytest.approx(expected)


def test_scores_are_exact_for_frequent_rare_and_unseen_words(spark):
    rng = random.Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, 40, rng.choice([5, 30, 500])) for _ in range(100)),
    ]
    texts = [
        *train_texts,
        "never seen",
        "w1 w400 unseen",
        generate_random_text(rng, 30_000, 600),
    ]
    model = train_language_model(
        documents(spark, train_texts),
        text_kinds=2,
        iterations=1,
        word_symbols=5,
        head_words=40,
    )
    scores = collect_by_doc_id(
        score_texts(
            with_conflicting_columns(documents(spark, texts), "score", "row"), model
        )
    )

    counts = Counter(token for text in train_texts for token in [*words_of(text), " "])
    symbol_ids = {
        word: symbol
        for symbol, word in enumerate([*model.lexicon.words[:5].to_pylist(), None, " "])
    }
    shared_symbol_total = 0.1 + sum(
        count + 0.1 for word, count in counts.items() if word not in symbol_ids
    )
    assert 5 < len(model.lexicon.words) <= 40
    for doc_id, text in enumerate(texts):
        tokens, row = [*words_of(text), " "], scores[doc_id]
        total = counts.total() + 0.1 * (len(counts) + 1)
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        )
        assert -math.inf < row["score"] < 0
        if len(tokens) <= 6:
            likelihood = sum(
                path_probabilities(
                    model.chain, [symbol_ids.get(token, 5) for token in tokens]
                ).values()
            )
            likelihood *= math.prod(
                (counts[token] + 0.1) / shared_symbol_total
                for token in tokens
                if token not in symbol_ids
            )
            assert row["score"] == pytest.approx(math.log10(likelihood))


def test_training_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(3)

    def generate_sentences(pattern):
        return " ".join(
            f"{word_class}{rng.randrange(4)}"
            for _ in range(15)
            for word_class in pattern.split()
        )

    docs_df = documents(
        spark, [generate_sentences("article noun verb") for _ in range(100)]
    )
    model, repartitioned_model = (
        train_language_model(df, text_kinds=2, word_classes=3, iterations=12)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert model.chain.emission == pytest.approx(
        repartitioned_model.chain.emission, abs=1e-3
    )
    assert model.chain.emission.sum(axis=0) == pytest.approx(1)
    held_out_df = documents(
        spark,
        [
            generate_sentences("article noun verb"),
            generate_sentences("article verb noun"),
        ],
    )
    scores = collect_by_doc_id(score_texts(held_out_df, model))
    assert scores[0]["score"] > scores[0]["base_score"] + 5
    assert scores[1]["score"] < scores[1]["base_score"]


def test_model_trained_on_empty_corpus_scores_every_row(spark):
    model = train_language_model(documents(spark, []), iterations=1)
    scores_df = score_texts(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [(1, "a b", None), (1, "a b", None), (None, None, None)],
        ),
        model,
    )
    assert to_multiset(scores_df, "doc_id", "n_tokens", "n_known", "base_score") == {
        (1, 3, 0, 0): 2,
        (None, 1, 0, 0): 1,
    }

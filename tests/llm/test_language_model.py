"""Test HMM recursions against brute-force path enumeration, and token counts against plain Python."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadtick.llm.hmm import Hmm
from roadtick.llm.language_model import train_language_model
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 3, 2], [3, 0, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])
TRAINING_ROWS = make_document_rows(200) + make_edge_case_rows(3000)


@pytest.fixture
def hmm() -> Hmm:
    rng = np.random.default_rng(3)
    return Hmm(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with a lexicon small enough that most words use the rare-word code path."""
    docs = with_conflicting_columns(documents(spark, TRAINING_ROWS))
    return train_language_model(docs, states=4, lexicon_bytes=1600)


def compute_path_probabilities(hmm: Hmm, sequence: list[int]) -> dict[tuple, float]:
    return {
        path: hmm.start[path[0]]
        * math.prod(
            hmm.transitions[transition] for transition in itertools.pairwise(path)
        )
        * math.prod(hmm.emissions[pair] for pair in zip(sequence, path))
        for path in itertools.product(range(len(hmm.start)), repeat=len(sequence))
    }


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split() + [b"THE END"]


def test_forward_algorithm_matches_sum_over_all_paths(hmm):
    expected = [
        math.log10(sum(compute_path_probabilities(hmm, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_expected_counts_match_weighted_average_over_all_paths(hmm):
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(hmm, sequence)
        for path, probability in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                expected,
                (row_indices, path * 2),
                probability / sum(path_probs.values()),
            )
    assert hmm.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_counts_and_base_scores_are_exact_for_edge_case_rows(spark, model):
    counts = Counter(token for _, text, _ in TRAINING_ROWS for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = TRAINING_ROWS[-40:] + [
        (8, " END unseen KA\nka ", None),
        (9, generate_text(-20, 30_000, "bb"), None),
    ]
    expected = []
    for doc_id, text, _ in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts).item(),
                base_score,
            )
        )

    scored_rows = collect_rows(
        model.score(with_conflicting_columns(documents(spark, rows)))
    )
    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (
        counts.total(),
        len(counts),
    )
    assert_same_rows([row[:4] for row in scored_rows], expected)
    assert all(-math.inf < row[4] < 0 for row in scored_rows)


def test_score_is_word_level_log_likelihood(spark, model):
    text = "ka lomita unseen sch"
    counts = Counter(token for _, text, _ in TRAINING_ROWS for token in tokenize(text))
    encoded = model.vocabulary.lexicon.encode(pa.array([text.encode()]))
    symbols = encoded.symbols[encoded.tokens]
    conditional_probs = [counts[token] + 0.5 for token in tokenize(text)]
    conditional_probs /= model.vocabulary.symbol_counts[symbols]
    probability = (
        sum(compute_path_probabilities(model.hmm, symbols).values())
        * conditional_probs.prod()
    )

    [(score,)] = collect_rows(
        model.score(documents(spark, [(1, text, None)])).select("score")
    )
    assert score == pytest.approx(math.log10(probability))
    assert conditional_probs.max() == 1 and model.hmm.emissions.sum(
        axis=0
    ) == pytest.approx(1)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    words = [
        word
        for lang in ("aa", "bb", "cc")
        for word in generate_text(-30, 100, lang).split()
    ]
    shuffled_words = random.Random(0).sample(words, len(words))
    docs = documents(
        spark, [(1, " ".join(words), None), (2, " ".join(shuffled_words), None)]
    )
    (*_, base_score, ordered_score), (*_, shuffled_score) = sorted(
        collect_rows(model.score(docs))
    )
    assert ordered_score > base_score + 30 and ordered_score > shuffled_score + 30


def test_training_is_independent_of_partitioning(spark):
    single_partition_hmm, multi_partition_hmm = (
        train_language_model(
            documents(spark, make_document_rows(40), partitions), iterations=2
        ).hmm
        for partitions in (1, 5)
    )
    assert single_partition_hmm.transitions == pytest.approx(
        multi_partition_hmm.transitions, rel=1e-4
    )


def test_handles_empty_inputs(spark, model):
    untrained_model = train_language_model(documents(spark, []), iterations=1)
    [(*id_and_counts, base_score, score)] = collect_rows(
        untrained_model.score(documents(spark, [(1, "ka lo", None)]))
    )
    assert (
        id_and_counts == [1, 3, 0]
        and base_score == pytest.approx(0)
        and -math.inf < score < 0
    )
    assert model.score(documents(spark, [])).isEmpty()
